"""Parse RFC 4180 CSV text into arrays of records and fields.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Loading files with
different headers and rejecting corrupt ones requires per-file headers and strict quote validation.
All patterns use possessive quantifiers, so they run in linear time and constant stack space on text of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",\n]*+)'
_WELL_FORMED_CSV = rf"\A\uFEFF?+(?:{_FIELD}(?:,|\r?\n))*+{_FIELD}\z"
_RECORD = r'(?:\A\uFEFF)?+((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++)'
_TO_RECORD_END = r'(?:[^"\n]++|"[^"]*+")*+\n'


def is_well_formed(content: Column) -> Column:
    """Return whether every quote opens a field, closes one, or is escaped by doubling inside one."""
    return ~content.contains('"') | content.rlike(_WELL_FORMED_CSV)


def split_records(content: Column) -> Column:
    """Split text into the header and records, keeping quotes and dropping empty lines and a BOM; null if malformed."""
    return when(is_well_formed(content), regexp_extract_all(content, lit(_RECORD), 1))


def first_record(content: Column) -> Column:
    """Return the first non-empty record with its quotes intact, or an empty string if there is none."""
    return regexp_extract(content, _RECORD, 1)


def trim_to_complete_records(text: Column) -> Column:
    """Truncate text after its last unquoted newline. The text must start at a record boundary."""
    return regexp_extract(text, rf"\A(?:{_TO_RECORD_END})*+", 0)


def extract_record_remainder(text: Column) -> Column:
    """Truncate text that starts inside a quoted field after its first unquoted newline, if there is one."""
    return regexp_extract(text, rf'(?s)\A(?:[^"]*+"{_TO_RECORD_END}|.*+)', 0)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )
