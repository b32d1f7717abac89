"""Read landed CSV files in strict or lenient mode.

The input has one row per file: a landing zone listing, or a table with each file's ``content``. Files are parsed in
chunks, one per row, so a single scan handles any number of files and header layouts. Only file-level validation
needs a shuffle, of one narrow row per chunk that has errors.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    from_csv,
    get,
    greatest,
    inline,
    length,
    lit,
    nullifzero,
    octet_length,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from slotcast.functions.csv_text import split_fields, split_records
from slotcast.functions.evaluation import evaluate_fields_once, let, once
from slotcast.functions.parsing import (
    LENIENT_NULL_TOKENS,
    CANONICAL_PATTERNS,
    STRICT_NULL_TOKENS,
    nullify_tokens,
    parse_fields,
)
from slotcast.operators.joins import broadcast_if_small
from slotcast.schema import (
    FILE_IDENTITY,
    FLAT_TYPES,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
    RAW_TYPES,
    to_ddl,
)
from slotcast.session import materialize
from slotcast.sources.csv_pieces import split_into_pieces

# (column name, type) pairs, hashable so they can be used as a cache key.
_Types = tuple[tuple[str, str], ...]


def _other_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per chunk, with ``readable``, the ``header`` fields and the record ``lines``.

    The header and lines are null for an unreadable file. An empty file has a null header and no lines.
    """
    files = split_into_pieces(files)
    metadata_columns = _other_columns(files)
    lines = col("_lines")
    chunk_struct = struct(
        lines.isNotNull().alias("readable"),
        split_fields(get(lines, 0)).alias("header"),
        F.slice(lines, 2, array_size(lines)).alias("lines"),
    )
    return files.select(
        *metadata_columns, once(split_records(col("content"))).alias("_lines")
    ).select(*metadata_columns, evaluate_fields_once(chunk_struct))


def count_records(content: Column) -> Column:
    """Count the records after the header, returning 0 for an unreadable file."""
    return greatest(array_size(split_records(content)) - 1, lit(0)).cast("bigint")


def _lowered(names: Column) -> Column:
    # ``lower`` loads Unicode tables on first use, which takes seconds per executor. ASCII names don't need them.
    def to_lowercase(name: Column) -> Column:
        is_ascii = length(name) == octet_length(name)
        return when(
            is_ascii, translate(name, ascii_uppercase, ascii_lowercase)
        ).otherwise(F.lower(name))

    return transform(names, to_lowercase)


def _positions(header: Column, columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header, or -1 if it is missing."""
    expected = lit(list(columns))
    return let(
        header,
        lambda names: transform(
            expected, lambda name: array_position(names, name).cast("int") - 1
        ),
    )


def _extract_field_values(
    fields: Column, null_tokens: Sequence[str], exempt: Sequence[int] = ()
) -> Column:
    """Return a record's fields in ``_positions`` order, converting null tokens to null."""

    def extract_value(position: Column, index: Column) -> Column:
        field = get(fields, position)
        cleaned = nullify_tokens(field, null_tokens)
        return (
            when(index.isin(*exempt), nullify_tokens(field, [""])).otherwise(cleaned)
            if exempt
            else cleaned
        )

    return transform("_positions", extract_value)


def _problem_struct(
    error: str | Column, column: Column | None = None, value: Column | None = None
) -> Column:
    return struct(
        lit(error).alias("error"),
        lit(column).cast("string").alias("column_name"),
        lit(value).cast("string").alias("value"),
    )


def _cast_strictly(values: Column, types: Mapping[str, str]) -> Column:
    """Return a struct of the typed ``record`` and the ``problems`` for fields that fail to cast."""
    values_by_name = {name: values[position] for position, name in enumerate(types)}
    error_types = lit(
        [
            "timestamp" if dtype == "timestamp_ntz" else "number"
            for dtype in types.values()
        ]
    )

    def with_cast_errors(record: Column) -> Column:
        invalid_positions = [
            when(record[name].isNull() & values_by_name[name].isNotNull(), position)
            for position, name in enumerate(types)
            if types[name] != "string"
        ]
        errors = transform(
            array_compact(array(*invalid_positions)),
            lambda i: _problem_struct(error_types[i], lit(list(types))[i], values[i]),
        )
        return struct(record.alias("record"), errors.alias("problems"))

    return let(parse_fields(values_by_name, types, whole_only=True), with_cast_errors)


def _parse_fast_path(line: Column, types: Mapping[str, str]) -> Column:
    """Return an initial ``when`` branch that uses the faster ``from_csv`` where it is equivalent to ``_cast_strictly``.

    This requires columns in landing order, lineage last, and every field empty or in its type's canonical format.
    """
    layout = {
        name: types[name]
        for name in sorted(types, key=lambda name: name in LINEAGE_COLUMNS)
    }
    matches_layout = (col("_width") == len(types)) & (
        col("_positions") == lit(list(map(list(layout).index, types)))
    )
    # Spark's CSV parser treats U+FFFF as end of input.
    patterns = CANONICAL_PATTERNS | {"string": r'[^\x00-\x1f",\\\uFFFF]++'}
    null_pattern = "|".join(re.escape(token) for token in STRICT_NULL_TOKENS if token)
    line_pattern = ",".join(
        rf"(?!(?:{null_pattern})(?:,|\z))(?:{patterns[dtype]})?+"
        for dtype in layout.values()
    )

    record = from_csv(line, to_ddl(layout))
    if list(layout) != list(types):
        record = let(
            record, lambda parsed: struct(*(parsed[name].alias(name) for name in types))
        )
    no_errors = array_repeat(_problem_struct(""), 0)
    typed = struct(record.alias("record"), no_errors.alias("problems"))
    return when(matches_layout & line.rlike(rf"\A{line_pattern}\z"), typed)


@cache
def _parse_lines_strictly(types: _Types, exempt: tuple[int, ...]) -> Column:
    def parse(fields: Column) -> Column:
        typed = let(
            _extract_field_values(fields, STRICT_NULL_TOKENS, exempt),
            lambda values: _cast_strictly(values, dict(types)),
        )
        field_count_error = array(
            _problem_struct("field_count", value=array_size(fields))
        )
        rejected = struct(
            lit(None).alias("record"), field_count_error.alias("problems")
        )
        return when(array_size(fields) == col("_width"), typed).otherwise(rejected)

    return transform(
        "lines",
        lambda line: _parse_fast_path(line, dict(types)).otherwise(
            let(split_fields(line), parse)
        ),
    )


def _parse_strictly(
    files: DataFrame,
    header: Column,
    keep_tokens_in: Collection[str],
    types: Mapping[str, str],
) -> DataFrame:
    files = split_into_pieces(files)
    metadata_columns = _other_columns(files)
    layout = struct(
        _positions(header, list(map(str.lower, types))).alias("_positions"),
        array_size(header).alias("_width"),
        (array_size(array_distinct(header)) < array_size(header)).alias("_repeats"),
    )
    lines = _parse_lines_strictly(
        tuple(types.items()), tuple(sorted(map(list(types).index, keep_tokens_in)))
    )
    parsed = (
        split_files(files)
        .select("*", evaluate_fields_once(layout))
        .select(*metadata_columns, "readable", "_repeats", once(lines).alias("_parsed"))
    )
    errors = (
        when(~col("readable"), array(_problem_struct("quoting")))
        .when(
            col("_repeats"),
            when(
                col("piece") == 0, array(_problem_struct("repeated_header"))
            ).otherwise(array()),
        )
        .otherwise(flatten("_parsed.problems"))
    )
    return parsed.select(
        *metadata_columns,
        col("_parsed.record").alias("records"),
        errors.alias("problems"),
    )


def parse_by_name(
    files: DataFrame,
    keep_tokens_in: Collection[str] = (),
    types: Mapping[str, str] = RAW_TYPES,
) -> DataFrame:
    """Return one row per chunk, with its typed ``records`` and ``problems``. Any error invalidates the whole file.

    Headers are matched to ``types`` regardless of order and case; extra columns are ignored and missing ones are null.
    Empty fields, ``NA`` and ``-999`` become null. The last two are preserved in the ``keep_tokens_in`` columns, since
    ``NA`` is also a country code.
    """
    return _parse_strictly(files, _lowered(col("header")), keep_tokens_in, types)


def parse_by_position(
    files: DataFrame, keep_tokens_in: Collection[str] = ()
) -> DataFrame:
    """Like ``parse_by_name``, but skip the header and require every record to have the raw columns in order."""
    return _parse_strictly(files, lit(list(RAW_COLUMNS)), keep_tokens_in, RAW_TYPES)


def _file_identity_columns(df: DataFrame) -> list[str]:
    return [name for name in FILE_IDENTITY if name in df.columns]


def list_problems(parsed: DataFrame) -> DataFrame:
    """Return one row per parse error: the file's ``path``, the ``error``, and any ``column_name`` and ``value``."""
    return parsed.select("path", inline("problems"))


def bad_files(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid file, with its error count and first error."""
    error_count = array_size("problems")
    file_key = _file_identity_columns(parsed)
    first_error = F.min(struct("piece", get("problems", 0).alias("problem")))["problem"]
    file_errors = (
        parsed.filter(error_count > 0)
        .groupBy(file_key)
        .agg(F.sum(error_count).alias("errors_seen"), first_error.alias("first"))
    )
    return file_errors.select(*file_key, "errors_seen", "first.*")


def exclude_rejected_files(chunks: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Filter out the chunks of ``rejected_files``, a materialized ``bad_files`` result."""
    file_key = _file_identity_columns(rejected_files)
    return chunks.join(
        broadcast_if_small(rejected_files.select(file_key)), file_key, "left_anti"
    )


def valid_records(parsed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return one row per record with its file's ``path``, excluding rejected files."""
    return exclude_rejected_files(parsed, rejected_files).select(
        "path", inline("records")
    )


def inspect_leniently(
    files: DataFrame, columns: Collection[str] = FLAT_TYPES
) -> DataFrame:
    """Report the outcome of a lenient load for each path: its ``error`` or null, record counts and schema drift."""
    overlong = F.filter(
        "lines", lambda line: array_size(split_fields(line)) > array_size("header")
    )
    error = (
        when(~bool_and("readable"), "unreadable")
        .when(count("header") == 0, "no_header")
        .when(F.sum("overlong") > 0, "surplus_fields")
    )
    return (
        split_files(files)
        .withColumn("overlong", array_size(overlong))
        .groupBy("path")
        .agg(
            error.alias("error"),
            F.sum(array_size("lines")).alias("records"),
            nullifzero(F.sum("overlong")).alias("overlong_records"),
            array_except(F.max("header"), lit([*columns, *LINEAGE_COLUMNS])).alias(
                "dropped_columns"
            ),
            array_except(lit(list(columns)), F.max("header")).alias("missing_columns"),
        )
    )


@cache
def _lenient_record(types: _Types) -> Column:
    def parse(values: Column) -> Column:
        return parse_fields(
            {name: values[position] for position, (name, _) in enumerate(types)},
            dict(types),
        )

    return let(
        split_fields(col("_line")),
        lambda fields: let(_extract_field_values(fields, LENIENT_NULL_TOKENS), parse),
    )


def lenient_records(
    files: DataFrame, types: Mapping[str, str] = FLAT_TYPES
) -> DataFrame:
    """Return one row of flat columns per record. Names must match exactly; missing or unparseable values are null."""
    metadata_columns = [name for name in _other_columns(files) if name != "parts"]
    return (
        split_files(files)
        .withColumn("_positions", once(_positions(col("header"), list(types))))
        .select(*metadata_columns, "_positions", explode("lines").alias("_line"))
        .select(
            *metadata_columns,
            evaluate_fields_once(_lenient_record(tuple(types.items()))),
        )
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Report schema drift between each readable file's header and the raw table's columns."""
    expected = lit(list(RAW_COLUMNS))
    header = col("header")
    lower_header = col("_lowered")
    matched_columns = array_intersect(lower_header, expected)
    case_mismatches = zip_with(
        header,
        lower_header,
        lambda name, lower: (name != lower) & array_contains(expected, lower),
    )
    return (
        split_files(files)
        .filter(header.isNotNull())
        .select("path", header)
        .distinct()
        .withColumn("_lowered", _lowered(header))
        .select(
            "path",
            array_size(header).alias("column_count"),
            sort_array(array_except(expected, lower_header)).alias("missing"),
            sort_array(array_except(lower_header, expected)).alias("unexpected"),
            array_contains(case_mismatches, True).alias("recased"),
            (matched_columns != array_intersect(expected, lower_header)).alias(
                "reordered"
            ),
            (header == expected).alias("same_layout"),
        )
    )


def count_nullified_fields(files: DataFrame) -> DataFrame:
    """Count the fields that a strict load converts to null, and the files affected, per raw column and null token.

    Rejected files are excluded because their values are never loaded.
    """
    chunks = split_into_pieces(files)
    null_tokens = [token for token in STRICT_NULL_TOKENS if token]
    accepted = exclude_rejected_files(
        chunks, materialize(bad_files(parse_by_name(chunks)), "refused-files")
    )

    def find_nullified_fields(line: Column) -> Column:
        fields = arrays_zip(col("column_name"), split_fields(line).alias("token"))
        return F.filter(
            fields,
            lambda field: field["token"].isin(null_tokens)
            & field["column_name"].isin(*RAW_COLUMNS),
        )

    return (
        split_files(accepted)
        .select("path", "lines", once(_lowered(col("header"))).alias("column_name"))
        .select("path", inline(flatten(transform("lines", find_nullified_fields))))
        .groupBy("column_name", "token")
        .agg(count("*").alias("fields"), count_distinct("path").alias("files"))
    )
