"""Parse strings into numbers and timestamps.

Spark's built-in casts are too permissive for this data: they read the icon code ``11d`` as 11.0 and ``2026`` as a
timestamp. Every parser here validates the format first and returns null if it doesn't match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    lit,
    rint,
    struct,
    transform,
    when,
)

from slotcast.functions.evaluation import let

# Field values treated as null in strict and lenient loads.
STRICT_NULL_TOKENS = ("", "NA", "-999")
LENIENT_NULL_TOKENS = ("", "NA")

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_NON_LEAP_MONTH_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"

# Values in these canonical formats always fit their type, so a single cast is enough.
CANONICAL_PATTERNS = {
    "bigint": r"-?\d{1,18}+",
    "double": r"-?\d{1,18}+(?:\.\d++)?",
    "timestamp_ntz": rf"[12]\d{{3}}-{_NON_LEAP_MONTH_DAY_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?",
}
_CANONICAL_INTEGER_PATTERN = rf"\A{CANONICAL_PATTERNS['bigint']}\z"
_CANONICAL_DOUBLE_PATTERN = rf"\A{CANONICAL_PATTERNS['double']}\z"


def nullify_tokens(text: Column, tokens: Sequence[str] = STRICT_NULL_TOKENS) -> Column:
    """Replace values that exactly match one of the tokens with null."""
    return when(~text.isin(*tokens), text)


def nullify_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_double(text: Column) -> Column:
    """Parse a numeric string as a finite double."""
    fast_path = when(text.rlike(_CANONICAL_DOUBLE_PATTERN), text.cast("double"))
    return fast_path.when(
        text.rlike(_NUMBER_PATTERN), nullify_non_finite(text.try_cast("double"))
    )


def parse_integer(text: Column, whole_only: bool = False) -> Column:
    """Parse a numeric string as a 64-bit integer.

    Fractional values are rounded half to even, or become null if ``whole_only`` is set. Overflow returns null.
    The value is cast via decimal so that large IDs don't lose precision.
    """
    double_value = text.try_cast("double")
    decimal_value = when(double_value == 0, lit(0)).otherwise(
        text.try_cast("decimal(38,19)")
    )
    rounded = bround(decimal_value)
    is_valid = text.rlike(_NUMBER_PATTERN)
    if whole_only:
        is_valid &= (double_value == rint(double_value)) & (decimal_value == rounded)
    return when(text.rlike(_CANONICAL_INTEGER_PATTERN), text.cast("bigint")).when(
        is_valid, rounded.try_cast("bigint")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string, with up to six fractional digits, as ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: str, whole_only: bool = False) -> Column:
    """Parse a string as one of the raw table's four data types."""
    if data_type == "bigint":
        return parse_integer(text, whole_only)
    if data_type == "double":
        return parse_double(text)
    if data_type == "timestamp_ntz":
        return parse_time(text)
    if data_type == "string":
        return text
    raise ValueError(f"No parser for the type {data_type}")


def are_canonical_numbers(texts: Column, count: int, data_type: str) -> Column:
    """Check whether all ``count`` strings in an array are null or match the numeric type's canonical format."""
    pattern = CANONICAL_PATTERNS[data_type]
    return array_join(texts, ",", "0").rlike(
        rf"\A{pattern}(?:,{pattern}){{{count - 1}}}\z"
    )


def parse_fields(
    texts: Mapping[str, Column], types: Mapping[str, str], whole_only: bool = False
) -> Column:
    """Parse each named string column as its target type and return the results as a struct.

    Columns of the same type are parsed together as an array, so each parser appears once in the plan, not once per column.
    """
    names_by_type: dict[str, list[str]] = {}
    for name in texts:
        names_by_type.setdefault(types[name], []).append(name)

    def parse_columns_of_type(data_type: str) -> Column:
        def parse_array(values: Column) -> Column:
            parsed_elements = transform(
                values, lambda text: parse_as(text, data_type, whole_only)
            )
            if data_type not in ("bigint", "double"):
                return parsed_elements
            return when(
                are_canonical_numbers(values, len(names_by_type[data_type]), data_type),
                values.cast(f"array<{data_type}>"),
            ).otherwise(parsed_elements)

        return let(array(*map(texts.get, names_by_type[data_type])), parse_array)

    def restore_column_order(parsed: Column) -> Column:
        return struct(
            *(
                parsed[types[name]][names_by_type[types[name]].index(name)].alias(name)
                for name in texts
            )
        )

    return let(
        struct(
            *(
                parse_columns_of_type(data_type).alias(data_type)
                for data_type in names_by_type
            )
        ),
        restore_column_order,
    )
