"""Validate and flatten forecast payloads.

A payload is a JSON object with a ``city`` object and a ``list`` of forecast entries. These functions expect it
as a variant in the ``document`` column. They run in the JVM, and only the two reports require a shuffle.

Flat columns are resolved by name alone: ``main_feels_like`` matches any leaf whose key path, joined by "_", equals it.
Names prefixed with ``city_`` are looked up in the city, and those with ``weather_`` in an entry's first condition.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    parse_json,
    posexplode,
    struct,
    to_json,
    try_variant_get,
    when,
)

from slotcast.errors import PayloadError
from slotcast.functions.evaluation import evaluate_fields_once, let, once
from slotcast.functions.json_values import (
    ANY_OBJECT_SCHEMA,
    array_length,
    is_object,
    leaf_names,
)
from slotcast.functions.parsing import are_canonical_numbers, parse_fields, parse_time
from slotcast.schema import FLAT_TYPES

# (column name, data type) pairs, hashable so they can be used as a cache key.
_ColumnTypes = tuple[tuple[str, str], ...]

# Reading an object with this schema preserves all its keys but nulls the leaf values in the first three levels.
_SHAPE_SCHEMA = "map<string, map<string, map<string, map<string, variant>>>>"


def payload_error(document: Column) -> Column:
    """Return a document's first validation error, or null if it is a valid payload. Individual entries aren't validated."""
    return (
        when(document.isNull(), "invalid_json")
        .when(~is_object(document), "not_object")
        .when(coalesce(array_length(document, "$.list"), lit(0)) == 0, "bad_list")
        .when(~is_object(document, "$.city"), "bad_city")
    )


def validate(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each document's validation ``error``, or its number of ``entries`` if it is valid."""
    error = payload_error(col("document"))
    entry_count = when(error.isNull(), array_length(col("document"), "$.list"))
    return documents.select(
        *keep_cols, error.alias("error"), entry_count.alias("entries")
    )


def require_valid(documents: DataFrame, id_col: str) -> None:
    """Raise ``PayloadError`` if the batch is empty or has invalid payloads, identifying the first one by ``id_col``."""
    first_invalid_expr = F.min(when(col("error").isNotNull(), struct(id_col, "error")))
    count, first_invalid = (
        validate(documents, [id_col]).agg(F.count("*"), first_invalid_expr).first()
    )
    if count == 0:
        raise PayloadError("The batch holds no payloads")
    if first_invalid is not None:
        raise PayloadError(
            f"The payload with {id_col} {first_invalid[id_col]} is malformed: {first_invalid['error']}"
        )


def _candidate_key_paths(column: str) -> Iterator[tuple[str, ...]]:
    """Yield every key path within the city or an entry that flattens to the column name, most deeply nested first."""
    prefix = ("weather[0]",) if column.startswith("weather_") else ()
    first, *rest = column.removeprefix("weather_" if prefix else "city_").split("_")
    for separators in product("._", repeat=len(rest)):
        yield *prefix, *"".join([first, *map(str.__add__, separators, rest)]).split(".")


def _build_struct_schema(leaf_type: str, paths: Sequence[tuple[str, ...]]) -> str:
    """Build a DDL struct schema with a field of ``leaf_type`` at each path."""
    fields = []
    for key in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == key and path[1:]]
        field_type = (
            _build_struct_schema(leaf_type, child_paths) if child_paths else leaf_type
        )
        fields.append(
            f"weather: array<{field_type}>"
            if key == "weather[0]"
            else f"`{key}`: {field_type}"
        )
    return f"struct<{', '.join(fields)}>"


def _build_read_schemas(types: _ColumnTypes) -> Iterator[tuple[str, str]]:
    """Yield (name, schema) pairs for reading an object. Each depth has its own, since a key may hold a leaf or an object.

    Leaves are read as strings so that one malformed value doesn't affect other fields.
    """
    string_cols = [name for name, data_type in types if data_type == "string"]
    for label, leaf_type, names in (
        ("text", "string", dict(types)),
        ("object", ANY_OBJECT_SCHEMA, string_cols),
    ):
        paths = [path for name in names for path in _candidate_key_paths(name)]
        for depth in sorted(set(map(len, paths))):
            yield f"{label}{depth}", _build_struct_schema(
                leaf_type, [path for path in paths if len(path) == depth]
            )


def _extract_column_text(leaves: Column, name: str, data_type: str) -> Column:
    """Extract a column as a string from the first candidate key path with a non-null, non-object value."""

    def read_path(label: str, path: tuple[str, ...]) -> Column:
        value = leaves[f"{label}{len(path)}"]
        for key in path:
            value = get(value["weather"], 0) if key == "weather[0]" else value[key]
        return value

    def extract_leaf(path: tuple[str, ...]) -> Column:
        text = read_path("text", path)
        # An object read as a string yields its JSON. A number never starts with "{", but a string value can.
        is_nested = (
            read_path("object", path).isNotNull()
            if data_type == "string"
            else text.startswith("{")
        )
        return when(~is_nested, text)

    return coalesce(*map(extract_leaf, _candidate_key_paths(name)))


@cache
def _extract_column_texts(types: _ColumnTypes) -> Column:
    # Outside a lambda, Spark codegen would emit a single method for all columns, too large for the JVM to compile.
    return let(
        col("_leaves"),
        lambda leaves: struct(
            *(
                _extract_column_text(leaves, *column).alias(column[0])
                for column in types
            )
        ),
    )


@cache
def _parsed(types: _ColumnTypes, whole_only: bool = False) -> Column:
    return parse_fields({name: col(name) for name, _ in types}, dict(types), whole_only)


def _with_column_texts(df: DataFrame, types: _ColumnTypes) -> DataFrame:
    """Replace the ``_leaves`` struct with one string column per field in ``types``."""
    return df.select(
        *(name for name in df.columns if name != "_leaves"),
        evaluate_fields_once(_extract_column_texts(types)),
    )


def _split_types_by_source(
    types: Mapping[str, str],
) -> tuple[_ColumnTypes, _ColumnTypes]:
    """Split ``types`` into city columns and entry columns. Both groups are always non-empty."""
    types = {"city_id": "bigint", "dt_txt": "string", **types}
    city_types = tuple(
        column for column in types.items() if column[0].startswith("city_")
    )
    return city_types, tuple(
        column for column in types.items() if column not in city_types
    )


def _extract_city(schema: str) -> Column:
    return try_variant_get("document", "$.city", schema)


def _extract_entries(schema: str) -> Column:
    """Extract a payload's entries with the given schema. Invalid payloads yield no entries."""
    document = col("document")
    return when(
        is_object(document, "$.city"),
        try_variant_get(document, "$.list", f"array<{schema}>"),
    )


@cache
def _extract_city_leaves(types: _ColumnTypes) -> Column:
    return struct(
        *(
            _extract_city(schema).alias(name)
            for name, schema in _build_read_schemas(types)
        )
    )


@cache
def _extract_entry_leaves(types: _ColumnTypes) -> Column:
    """Extract each entry's leaves directly from the document. Extracting an entry as a variant would re-encode it."""
    return arrays_zip(
        *(
            _extract_entries(schema).alias(name)
            for name, schema in _build_read_schemas(types)
        )
    )


def flatten(
    documents: DataFrame,
    keep_cols: Sequence[str],
    types: Mapping[str, str] = FLAT_TYPES,
) -> DataFrame:
    """Flatten valid payloads to one row per entry, with ``keep_cols``, ``entry_no`` and the columns in ``types``.

    The output schema is the same regardless of which keys a batch has. Only an entry's first weather condition
    is used, and entries without a valid ``dt_txt`` are dropped.
    """
    city_types, entry_types = _split_types_by_source(types)
    cities = _with_column_texts(
        documents.select(
            *keep_cols,
            "document",
            once(_extract_city_leaves(city_types)).alias("_leaves"),
        ),
        city_types,
    )
    cities = cities.select(
        *keep_cols, "document", evaluate_fields_once(_parsed(city_types))
    )
    passthrough_cols = [*keep_cols, *dict(city_types)]
    entries = cities.select(
        *passthrough_cols,
        posexplode(_extract_entry_leaves(entry_types)).alias("_index", "_leaves"),
    )
    return (
        _with_column_texts(entries, entry_types)
        .filter(parse_time(col("dt_txt")).isNotNull())
        .select(*passthrough_cols, "_index", evaluate_fields_once(_parsed(entry_types)))
        .select(*keep_cols, (col("_index") + 1).alias("entry_no"), *types)
    )


def count_flatten_losses(documents: DataFrame, batch_col: str) -> DataFrame:
    """Count the entries that silently lose data during flattening, by batch, ``column_name`` and ``loss`` type.

    Entries without a valid timestamp are ``dropped``. In the rest, weather conditions after the first are ``ignored``,
    unparseable numbers are ``nulled``, and fractional values in integer columns are ``rounded``.
    """
    numeric_types = tuple(
        column for column in FLAT_TYPES.items() if column[1] != "string"
    )
    city_types, entry_types = _split_types_by_source(dict(numeric_types))
    cities = _with_column_texts(
        documents.select(
            batch_col,
            "document",
            once(_extract_city_leaves(city_types)).alias("_leaves"),
        ),
        city_types,
    )
    entries = cities.select(
        batch_col,
        *dict(city_types),
        explode(_extract_entry_leaves(entry_types)).alias("_leaves"),
    )

    def are_all_canonical(data_type: str) -> Column:
        names = [
            name for name, column_type in numeric_types if column_type == data_type
        ]
        return are_canonical_numbers(array(*names), len(names), data_type)

    def build_loss(column: str, loss_type: str | Column) -> Column:
        return struct(lit(column).alias("column_name"), lit(loss_type).alias("loss"))

    def detect_parse_loss(name: str) -> Column:
        loss_type = when(col("_kept")[name].isNull(), "nulled").otherwise("rounded")
        return when(
            col(name).isNotNull() & col("_exact")[name].isNull(),
            build_loss(name, loss_type),
        )

    is_dropped = parse_time(col("dt_txt")).isNull()
    has_extra_conditions = col("_conditions") > 1
    field_losses = array(
        when(has_extra_conditions, build_loss("weather", "ignored")),
        *map(detect_parse_loss, dict(numeric_types)),
    )
    losses = when(is_dropped, array(build_loss("dt_txt", "dropped"))).otherwise(
        field_losses
    )
    return (
        _with_column_texts(
            entries.withColumn("_conditions", array_size("_leaves.text2.weather")),
            entry_types,
        )
        .filter(
            is_dropped
            | has_extra_conditions
            | ~are_all_canonical("bigint")
            | ~are_all_canonical("double")
        )
        .select(
            "*",
            evaluate_fields_once(
                struct(
                    _parsed(numeric_types).alias("_kept"),
                    _parsed(numeric_types, True).alias("_exact"),
                )
            ),
        )
        .select(batch_col, inline(array_compact(losses)))
        .groupBy(batch_col, "column_name", "loss")
        .agg(F.count("*").alias("entries"))
    )


def field_drift(
    documents: DataFrame, batch_col: str, expected_cols: Collection[str] = FLAT_TYPES
) -> DataFrame:
    """Report schema drift per batch: ``unexpected`` fields with their entry counts, and ``missing`` columns.

    Entries are grouped by shape first, so field names are extracted only once per distinct shape.
    """
    conditions = _extract_entries(f"struct<weather: array<{_SHAPE_SCHEMA}>>")
    entries = arrays_zip(
        _extract_entries(_SHAPE_SCHEMA).alias("entry"), conditions.alias("conditions")
    )
    first_condition = get("conditions.weather", 0)
    shape_counts = (
        documents.select(
            batch_col,
            "document",
            once(to_json(_extract_city(_SHAPE_SCHEMA))).alias("city"),
        )
        .select(batch_col, "city", inline(entries))
        .groupBy(
            batch_col,
            "city",
            to_json("entry").alias("entry"),
            to_json(first_condition).alias("condition"),
        )
        .agg(F.count("*").alias("entries"))
    )

    def get_field_names(shape_col: str, prefix: str = "") -> Column:
        return leaf_names(parse_json(shape_col), prefix)

    present_fields = array_distinct(
        concat(
            array_remove(get_field_names("entry"), "weather"),
            get_field_names("city", "city_"),
            get_field_names("condition", "weather_"),
        )
    )
    is_expected = col("field").isin(*expected_cols)
    return (
        shape_counts.select(batch_col, "entries", present_fields.alias("present"))
        .withColumn("field", explode(array_union("present", lit(list(expected_cols)))))
        .groupBy(batch_col, "field")
        .agg(
            F.sum(
                when(array_contains("present", col("field")), col("entries")).otherwise(
                    0
                )
            ).alias("entries")
        )
        .filter(~is_expected | (col("entries") == 0))
        .select(
            batch_col,
            "field",
            when(is_expected, "missing").otherwise("unexpected").alias("drift"),
            "entries",
        )
    )
