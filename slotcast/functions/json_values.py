"""Parse JSON text into variants and inspect their type and structure."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    get_json_object,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    to_json,
    transform,
    transform_keys,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

# Any JSON object can be cast to this schema, but no other JSON value can.
ANY_OBJECT_SCHEMA = "struct<unused: boolean>"

_EMPTY_VALUE = (
    r'\A\s*+(?:null|false|-?0(?:\.0++)?(?:[eE][+-]?\d++)?|""|\[\s*+\]|\{\s*+\})\s*+\z'
)


def parse_document(text: Column) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON value.

    ``try_parse_json`` ignores trailing content. To detect it, the text is wrapped in an array with its own hash
    appended as a sentinel. The text is a single value only if the sentinel is the second element.
    """
    sentinel = xxhash64(text).cast("string")
    second_element = get_json_object(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "$[1]"
    )
    return when(second_element == sentinel, try_parse_json(text))


def is_empty_value(text: Column) -> Column:
    """Return whether JSON text is null, false, zero, or an empty string, array or object."""
    return text.rlike(_EMPTY_VALUE)


def is_object(document: Column, path: str = "$") -> Column:
    return try_variant_get(document, path, ANY_OBJECT_SCHEMA).isNotNull()


def array_length(document: Column, path: str = "$") -> Column:
    """Return the length of the array at ``path`` without copying its elements, or null if it isn't an array."""
    return array_size(try_variant_get(document, path, "array<boolean>")).cast("bigint")


def extract_integer_text(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path`` as a string, or null for any other value, such as 7.0 or "7"."""
    value_type = schema_of_variant(try_variant_get(document, path, "variant"))
    is_integer = value_type.rlike(r"\A(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))\z")
    return when(is_integer, try_variant_get(document, path, "string"))


def json_type(document: Column) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``null``, ``string``, ``boolean`` or ``number``."""
    value_type = schema_of_variant(document)
    return (
        when(is_object(document), "object")
        .when(array_length(document).isNotNull(), "array")
        .when(value_type == "VOID", "null")
        .when(value_type == "STRING", "string")
        .when(value_type == "BOOLEAN", "boolean")
        .when(document.isNotNull(), "number")
    )


def leaf_names(document: Column, prefix: str = "") -> Column:
    """Return an object's flattened leaf names, with nested keys joined by "_", or an empty array for non-objects.

    Arrays and nulls count as leaves. An empty object has no leaves.
    """
    nodes_schema = "array<struct<name: string, value: variant>>"

    def get_children(value: Column, key_prefix: Column) -> Column:
        members = transform_keys(
            value.try_cast("map<string, variant>"),
            lambda key, _: concat(key_prefix, key),
        )
        return map_entries(members).cast(nodes_schema)

    def expand_node(node: Column) -> Column:
        return coalesce(
            get_children(node["value"], concat(node["name"], lit("_"))), array(node)
        )

    root_nodes = coalesce(
        get_children(document, lit(prefix)), array().cast(nodes_schema)
    )
    # Each iteration flattens one nesting level. The number of opening braces is an upper bound on the depth.
    iterations = array_repeat(
        lit(0), zeroifnull(regexp_count(to_json(document), lit(r"\{")))
    )
    return aggregate(
        iterations, root_nodes, lambda acc, _: flatten(transform(acc, expand_node))
    )["name"]
