"""Brute-force reference implementations of the file and payload queries, in plain Python.

Each function named after a query takes a dataset directory and returns that query's expected rows.
"""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from fnmatch import fnmatchcase
from fractions import Fraction

import pyarrow.parquet as pq

from slotcast.schema import FLAT_TYPES, RAW_COLUMNS, RAW_TYPES

LOAD_TIME = datetime(2026, 3, 22, 8)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse RFC 4180 text into records, including the header. Return None if the quoting is malformed."""
    text = content.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    state = "start"
    position = 0
    while position < len(text):
        if state != "quoted" and text.startswith("\r\n", position):
            position += 1
        char, position = text[position], position + 1
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "plain":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == "\n":
            records += [[*fields, field]] * bool(fields or state != "start")
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return (
        None
        if state == "quoted"
        else records + [[*fields, field]] * bool(fields or state != "start")
    )


def parse_value(text, data_type: str, whole_only: bool = False):
    if text is None or data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return _time(
            r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?", text
        )
    text = str(text)
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ) or math.isinf(float(text)):
        return None
    if data_type == "double":
        return float(text)
    exact_value = Fraction(text.strip()) if float(text) else 0
    is_valid_bigint = -(2**63) <= round(exact_value) < 2**63 and not (
        whole_only and exact_value != round(exact_value)
    )
    return round(exact_value) if is_valid_bigint else None


def _time(pattern: str, text) -> datetime | None:
    match = re.fullmatch(pattern, text, re.ASCII) if isinstance(text, str) else None
    try:
        return match and datetime(
            *map(int, match.groups()[:6]), int((match[7] or "").ljust(6, "0"))
        )
    except ValueError:
        return None


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _read_dated_files(data_dir: str) -> list[tuple[date, dict]]:
    dated_files = []
    for file in table(data_dir, "csv_files"):
        partition = ["", *file["path"].split("/")][-2]
        if partition.startswith("dt=") and (
            partition_ts := parse_value(partition[3:] + " 00:00:00", "timestamp_ntz")
        ):
            dated_files.append((partition_ts.date(), file))
    return dated_files


def read_csv_strict(content: str, by_name: bool) -> tuple[list[tuple], list[tuple]]:
    """Return a file's typed rows and parse errors. Any error rejects all of the file's rows."""
    records = parse_csv(content)
    if records is None:
        return [], [("quoting", None, None)]
    header = (
        [name.lower() for name in records[0]] if by_name and records else RAW_COLUMNS
    )
    rows = []
    errors = [("repeated_header", None, None)] * (len(set(header)) < len(header))
    for fields in records[1:]:
        if len(fields) != len(header):
            errors.append(("field_count", None, str(len(fields))))
            continue
        raw_values = {
            name: field
            for name, field in zip(header, fields)
            if field not in ("", "NA", "-999")
        }
        row = {
            name: parse_value(raw_values.get(name), data_type, whole_only=True)
            for name, data_type in RAW_TYPES.items()
        }
        for name, value in row.items():
            if value is None and name in raw_values:
                errors.append(
                    (
                        "timestamp" if RAW_TYPES[name] == "timestamp_ntz" else "number",
                        name,
                        raw_values[name],
                    )
                )
        rows.append(tuple(row.values()))
    return [] if errors else rows, errors


def scan_csv_by_name(data_dir: str) -> list[tuple]:
    return [
        (f["path"], *row)
        for _, f in _read_dated_files(data_dir)
        for row in read_csv_strict(f["content"], True)[0]
    ]


def scan_csv_positional(data_dir: str) -> list[tuple]:
    return [
        (f["path"], *row)
        for _, f in _read_dated_files(data_dir)
        for row in read_csv_strict(f["content"], False)[0]
    ]


def validate_csv_dry_run(data_dir: str) -> list[tuple]:
    return [
        (f["path"], *error)
        for _, f in _read_dated_files(data_dir)
        for error in read_csv_strict(f["content"], False)[1]
    ]


def stream_ingest(data_dir: str) -> list[tuple]:
    return scan_csv_by_name(data_dir)


def csv_header_drift(data_dir: str) -> list[tuple]:
    result = []
    for file in table(data_dir, "csv_files"):
        for header in (parse_csv(file["content"]) or [])[:1]:
            normalized = [name.lower() for name in header]
            positions = [
                RAW_COLUMNS.index(name)
                for name in dict.fromkeys(normalized)
                if name in RAW_COLUMNS
            ]
            missing = sorted(set(RAW_COLUMNS) - set(normalized))
            unexpected = sorted(set(normalized) - set(RAW_COLUMNS))
            has_case_mismatch = any(
                name not in RAW_COLUMNS and name.lower() in RAW_COLUMNS
                for name in header
            )
            flags = (
                has_case_mismatch,
                positions != sorted(positions),
                tuple(header) == RAW_COLUMNS,
            )
            result.append((file["path"], len(header), missing, unexpected, *flags))
    return result


def null_tokens(data_dir: str) -> list[tuple]:
    paths_by_column_token = defaultdict(list)
    for _, file in _read_dated_files(data_dir):
        records = (
            []
            if read_csv_strict(file["content"], True)[1]
            else parse_csv(file["content"])
        )
        for name, field in (
            cell for fields in records[1:] for cell in zip(records[0], fields)
        ):
            if field in ("NA", "-999") and name.lower() in RAW_COLUMNS:
                paths_by_column_token[name.lower(), field].append(file["path"])
    return [
        (*key, len(paths), len(set(paths)))
        for key, paths in paths_by_column_token.items()
    ]


def _reads_by_date(data_dir: str, skipped_files=()) -> dict[date, list]:
    results = defaultdict(list)
    for day, file in _read_dated_files(data_dir):
        is_new = (file["path"], file["etag"], file["modified_at"]) not in skipped_files
        results[day] += [read_csv_strict(file["content"], True)] if is_new else []
    return results


def load_partition_once(data_dir: str) -> list[tuple]:
    loaded_files = {
        (r["path"], r["etag"], r["modified_at"])
        for r in table(data_dir, "load_history")
        if r["status"] == "LOADED"
    }
    report = []
    for day, results in _reads_by_date(data_dir, loaded_files).items():
        num_failed = sum(bool(errors) for _, errors in results)
        load_counts = (
            (0, 0)
            if num_failed
            else (len(results), sum(len(rows) for rows, _ in results))
        )
        report.append(
            (
                day,
                "aborted" if num_failed else "loaded" if results else "nothing_new",
                len(results),
                num_failed,
                *load_counts,
                0,
            )
        )
    return report


def force_reload_partition(data_dir: str) -> list[tuple]:
    existing_keys = defaultdict(list)
    reloaded_keys = defaultdict(list)
    for row in table(data_dir, "raw_forecasts"):
        existing_keys[row["source_file_name"]].append((row["city_id"], row["dt"]))
    for results in _reads_by_date(data_dir).values():
        if not any(errors for _, errors in results):
            for row in (
                dict(zip(RAW_COLUMNS, values)) for rows, _ in results for values in rows
            ):
                reloaded_keys[row["source_file_name"]].append(
                    (row["city_id"], row["dt"])
                )
    return [
        (
            file_name,
            len(existing_keys[file_name]),
            len(new_keys),
            len(existing_keys[file_name] + new_keys),
            len(set(existing_keys[file_name])),
            len(set(existing_keys[file_name] + new_keys)),
        )
        for file_name, new_keys in reloaded_keys.items()
    ]


def _backfill(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    loaded_files = {row["source_file_name"] for row in table(data_dir, "raw_forecasts")}
    report, appended_rows = [], []
    for file in sorted(table(data_dir, "csv_files"), key=lambda file: file["path"]):
        file_name, records = _name(file["path"]), parse_csv(file["content"])
        if not fnmatchcase(file_name, "output_*.csv"):
            continue
        file_ts = _time(
            r"output_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)(?:_(\d{6}))?\.csv",
            file_name,
        )
        if file_ts and file_name in loaded_files:
            report.append((file["path"], file_ts, "skipped", 0))
        elif (
            not file_ts
            or not records
            or any(len(fields) > len(records[0]) for fields in records)
        ):
            report.append((file["path"], file_ts, "failed", 0))
        else:
            report.append((file["path"], file_ts, "loaded", len(records) - 1))
            for fields in records[1:]:
                raw_values = {
                    column: None if text in ("", "NA") else text
                    for column, text in reversed(list(zip(records[0], fields)))
                }
                values = (
                    parse_value(raw_values.get(column), data_type)
                    for column, data_type in FLAT_TYPES.items()
                )
                appended_rows.append((*values, file_name, file_ts, LOAD_TIME, None))
                loaded_files.add(file_name)
    return report, appended_rows


def backfill_files(data_dir: str) -> list[tuple]:
    return _backfill(data_dir)[0]


def load_file(data_dir: str) -> list[tuple]:
    return _backfill(data_dir)[1]


def backfill_findings(data_dir: str) -> list[tuple]:
    content_by_path = {
        file["path"]: file["content"] for file in table(data_dir, "csv_files")
    }
    findings = []
    for path, file_ts, status, row_count in backfill_files(data_dir):
        records = parse_csv(content_by_path[path])
        if status == "loaded":
            findings += [
                (path, "dropped_column", name, row_count)
                for name in set(records[0]) - set(RAW_COLUMNS)
            ]
            findings += [
                (path, "missing_column", name, row_count)
                for name in FLAT_TYPES
                if name not in records[0]
            ]
        elif status == "failed" and file_ts and records:
            findings.append(
                (
                    path,
                    "surplus_fields",
                    None,
                    sum(len(fields) > len(records[0]) for fields in records),
                )
            )
        elif status == "failed":
            reason = (
                "bad_name"
                if not file_ts
                else "no_header" if records == [] else "unreadable"
            )
            findings.append((path, reason, None, None))
    return findings


def reconcile_loads(data_dir: str) -> list[tuple]:
    csv_counts, history_counts = Counter(), Counter()
    for file in table(data_dir, "csv_files"):
        csv_counts[_name(file["path"])] += len((parse_csv(file["content"]) or [])[1:])
    for load in table(data_dir, "load_history"):
        if load["status"] == "LOADED":
            history_counts[_name(load["path"])] += load["rows_loaded"] or 0
    raw_counts = Counter(
        row["source_file_name"] for row in table(data_dir, "raw_forecasts")
    )
    result = []
    for name in {*csv_counts, *history_counts, *raw_counts} - {None}:
        if name not in history_counts:
            status = "no_history" if raw_counts[name] else "never_loaded"
        elif history_counts[name] != raw_counts[name]:
            status = "count_mismatch"
        else:
            status = (
                "no_file"
                if name not in csv_counts
                else "ok" if csv_counts[name] == raw_counts[name] else "file_mismatch"
            )
        result.append(
            (
                name,
                csv_counts.get(name),
                history_counts.get(name),
                raw_counts[name],
                status,
            )
        )
    return result


def _try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _leaves(value, prefix: str = "") -> dict:
    flattened = {}
    for key, child in value.items() if isinstance(value, dict) else ():
        flattened |= (
            _leaves(child, f"{prefix}{key}_")
            if isinstance(child, dict)
            else {prefix + key: child}
        )
    return flattened


def extract_entry_fields(payload, weather_objects: bool = False) -> list[dict]:
    """Return the flattened fields of each forecast entry, or an empty list if the payload is invalid."""
    if not (
        isinstance(payload, dict)
        and isinstance(payload.get("list"), list)
        and isinstance(payload.get("city"), dict)
    ):
        return []
    entries = []
    for entry in payload["list"]:
        entry = entry if isinstance(entry, dict) else {}
        conditions = entry.get("weather")
        first_condition = (
            conditions[0] if isinstance(conditions, list) and conditions else None
        )
        entry_fields = _leaves(entry if weather_objects else entry | {"weather": None})
        entry_fields.pop("weather", None)
        entries.append(
            entry_fields
            | _leaves(first_condition, "weather_")
            | _leaves(payload["city"], "city_")
        )
    return entries


def schema_drift_report(data_dir: str) -> list[tuple]:
    counts = defaultdict(Counter)
    for response in table(data_dir, "api_responses"):
        for fields in extract_entry_fields(
            _try_parse_json(response["body"]), weather_objects=True
        ):
            counts[response["dag_run_id"]].update(fields.keys())
    unexpected = [
        (run, f, "unexpected", n)
        for run, seen in counts.items()
        for f, n in seen.items()
        if f not in FLAT_TYPES
    ]
    return unexpected + [
        (run, f, "missing", 0)
        for run, seen in counts.items()
        for f in FLAT_TYPES
        if f not in seen
    ]


def replay_raw_json(data_dir: str) -> list[tuple]:
    rows = []
    for file in table(data_dir, "json_files"):
        file_ts = _time(
            r".*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)_(\d{6})\.json", file["path"]
        )
        parsed_json = _try_parse_json(file["content"]) if file_ts else None
        for payload in parsed_json if isinstance(parsed_json, list) else [parsed_json]:
            for fields in extract_entry_fields(payload):
                if parse_value(fields.get("dt_txt"), "timestamp_ntz"):
                    values = (
                        parse_value(fields.get(column), data_type)
                        for column, data_type in FLAT_TYPES.items()
                    )
                    rows.append(
                        (
                            *values,
                            f"output_{file_ts:%Y%m%d_%H%M%S_%f}.csv",
                            file_ts,
                            file_ts,
                            "replay",
                        )
                    )
    return rows


def flatten_losses(data_dir: str) -> list[tuple]:
    counts = Counter()
    for response in table(data_dir, "api_responses"):
        payload = _try_parse_json(response["body"])
        for position, fields in enumerate(extract_entry_fields(payload)):
            if not parse_value(fields.get("dt_txt"), "timestamp_ntz"):
                counts[response["dag_run_id"], "dt_txt", "dropped"] += 1
                continue
            conditions = payload["list"][position].get("weather")
            counts[response["dag_run_id"], "weather", "ignored"] += (
                isinstance(conditions, list) and len(conditions) > 1
            )
            for column, data_type in FLAT_TYPES.items():
                if (
                    fields.get(column) is not None
                    and parse_value(fields[column], data_type, whole_only=True) is None
                ):
                    loss_type = (
                        "nulled"
                        if parse_value(fields[column], data_type) is None
                        else "rounded"
                    )
                    counts[response["dag_run_id"], column, loss_type] += 1
    return [(*key, count) for key, count in counts.items() if count]
