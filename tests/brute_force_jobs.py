"""Reference implementations of the quality-gated jobs. Each build recomputes and checks every model in DuckDB."""

import json
from datetime import datetime, timedelta
from functools import cache
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from slotcast.models.queries import REPORT_TIME
from slotcast.schema import FLAT_TYPES
from slotcast.statements import statement
from tests.brute_force import extract_entry_fields, parse_value, table
from tests.support import rows_of, run_sql

CHECK_DEPENDENCIES = {
    "row_count": None,
    "volume": "row_count",
    "freshness": "volume",
    "staging": "freshness",
}
CHECK_DEPENDENCIES |= dict.fromkeys(
    ("enriched", "city_dimension", "city_history"), "staging"
)
CHECK_DEPENDENCIES |= {
    "fact": "city_dimension",
    "daily_summary": "fact",
    "current_conditions": "enriched",
}

# Maps each model except city_history to the SQL statement that produces its rows.
MODELS = {
    ("staging", "staging", "view"): "latest_forecast",
    ("enriched", "intermediate", "view"): "enrich_forecasts",
    ("city_dimension", "analytics", "table"): "city_dimension",
    ("fact", "analytics", "incremental"): "full_refresh_fact",
    ("daily_summary", "analytics", "table"): "daily_summary",
    ("current_conditions", "reports", "view"): "current_conditions",
}


def query_raw(raw_table: pa.Table, query_name: str, now=REPORT_TIME) -> pa.Table:
    connection = duckdb.connect()
    connection.register("raw_forecasts", raw_table)
    return pa.table(
        connection.sql(statement(query_name).replace(REPORT_TIME, str(now)))
    )


def _read_sorted_runs(data_dir: str) -> list[dict]:
    return sorted(
        table(data_dir, "extract_runs"),
        key=lambda run: (run["run_ts"], run["dag_run_id"]),
    )


def _is_low_volume(row_count: int, baseline_counts: list[int]) -> bool:
    return len(baseline_counts) >= 3 and row_count < mean(baseline_counts[-7:]) / 2


@cache
def gated_refresh(data_dir: str) -> list[tuple]:
    raw_table = pq.read_table(f"{data_dir}/raw_forecasts.parquet")
    report = []
    published_at = {}
    for now in (datetime(2026, 3, day, 12) for day in (4, 5, 7, 9, 11, 12, 21)):
        ingested_table = raw_table.filter(pc.field("ingested_at") <= now)
        input_table = raw_table if now.day == 21 else ingested_table
        due_run_ids = [
            run["dag_run_id"]
            for run in _read_sorted_runs(data_dir)
            if run["run_type"] == "scheduled" and run["run_ts"] <= now
        ]
        volumes = sorted(
            rows_of(query_raw(input_table, "run_volumes")),
            key=lambda run: (run[1] or datetime.max, run[0]),
        )
        row_count = sum(
            count for run_id, _, count in volumes if [run_id] == due_run_ids[-1:]
        )
        age = now - (pc.max(ingested_table["ingested_at"]).as_py() or datetime.min)
        statuses = {
            "row_count": "pass" if row_count else "error",
            "volume": (
                "error"
                if _is_low_volume(
                    row_count, [v[2] for v in volumes if [v[0]] != due_run_ids[-1:]]
                )
                else "pass"
            ),
            "freshness": (
                "error"
                if age > timedelta(hours=50)
                else "warn" if age > timedelta(hours=26) else "pass"
            ),
        }
        checks = query_raw(input_table, "check_report", now).to_pylist()
        for status in ("warn", "error"):
            statuses |= {
                check["model"]: status for check in checks if check["status"] == status
            }
        for position, (step, upstream) in enumerate(CHECK_DEPENDENCIES.items()):
            statuses[step] = (
                "skipped"
                if statuses.get(upstream) in ("error", "skipped")
                else statuses.get(step, "pass")
            )
            if position >= 3 and statuses[step] in ("pass", "warn"):
                published_at[step] = now
            report.append((now, step, statuses[step], published_at.get(step)))
    return report


def build_models(data_dir: str) -> list[tuple]:
    counts = [
        (
            *model,
            *rows_of(
                run_sql(
                    f"SELECT count(*), count(DISTINCT city_id) FROM ({statement(query_name)})",
                    data_dir,
                )
            )[0],
        )
        for model, query_name in MODELS.items()
    ]
    city_count = counts[2][-1]
    return [*counts, ("city_history", "snapshots", "snapshot", city_count, city_count)]


def reopen_published_models(data_dir: str) -> list[tuple]:
    raw_table, sources = pq.read_table(f"{data_dir}/raw_forecasts.parquet"), {
        "city_history": ("snapshots", "city_dimension")
    }
    sources |= {
        model: (layer, query_name) for (model, layer, _), query_name in MODELS.items()
    }
    rows_by_model = {model: [] for model in sources}
    report = []
    for now, model, _, published_at in (
        row for row in gated_refresh(data_dir) if row[1] in sources
    ):
        if published_at == now:
            input_table = (
                raw_table
                if now.day == 21
                else raw_table.filter(pc.field("ingested_at") <= now)
            )
            rows = query_raw(input_table, sources[model][1], now).to_pylist()
            if model == "city_history":
                current_versions = {
                    version["city_id"]: version for version in rows_by_model[model]
                }
                snapshot = [
                    {
                        name: row[name]
                        for name in ("city_id", "city_name", "city_population")
                    }
                    for row in rows
                ]
                changed_rows = [
                    record
                    for record in snapshot
                    if record != current_versions.get(record["city_id"])
                ]
                rows = rows_by_model[model] + [
                    record for record in changed_rows if record["city_id"] is not None
                ]
            rows_by_model[model] = rows
        rows = rows_by_model[model]
        total = sum(row.get("main_temp") or row.get("temp_avg") or 0 for row in rows)
        if model.startswith("city_"):
            total = sum(row["city_population"] or 0 for row in rows)
        city_ids = {row["city_id"] for row in rows} - {None}
        report.append(
            (
                now,
                model,
                sources[model][0],
                published_at,
                len(rows),
                len(city_ids),
                total,
            )
        )
    return report


def adopt_new_fields(data_dir: str) -> list[tuple]:
    def parse_fields(fields: dict, column_types: dict) -> list:
        values = (
            parse_value(fields.get(name), data_type)
            for name, data_type in column_types.items()
        )
        return [None if str(value) in ("", "NA", "-999") else value for value in values]

    new_column_types = {
        "main_uv_index": "bigint",
        "air_source_kind": "string",
        "city_district": "string",
    }
    rows = []
    runs = {
        run["dag_run_id"]: run
        for run in run_sql(statement("extract_statuses"), data_dir).to_pylist()
    }
    for response in run_sql(statement("fetch_payloads"), data_dir).to_pylist():
        if (run := runs.get(response["dag_run_id"])) and run["status"] == "loaded":
            run_ts = run["run_ts"]
            lineage = (
                f"output_{run_ts:%Y%m%d_%H%M%S_%f}.csv",
                run_ts,
                run_ts,
                run["dag_run_id"],
            )
            for fields in extract_entry_fields(json.loads(response["body"])):
                if parse_value(fields.get("dt_txt"), "timestamp_ntz"):
                    new_values = parse_fields(
                        fields if run_ts >= datetime(2026, 3, 18) else {},
                        new_column_types,
                    )
                    rows.append(
                        (*parse_fields(fields, FLAT_TYPES), *lineage, *new_values)
                    )
    return rows
