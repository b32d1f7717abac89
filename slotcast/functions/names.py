"""Build landing zone paths and file names, and parse run timestamps and landing dates from them.

Files are stored under ``weather/<raw or flat>/dt=<landing date>/``. A run writes its payloads to
``<city id>_<ts>.json`` and its flattened rows to ``output_<ts>.csv``, where ``<ts>`` is ``yyyyMMdd_HHmmss_ffffff``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
)

from slotcast.functions.parsing import parse_time

PREFIX = "weather"
KINDS = ("raw", "flat")
UNDATED = "undated"

_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"
_CSV_MICROS_PATTERN = rf"\Aoutput_{_TIMESTAMP_PATTERN}_(\d{{6}})\.csv\z"
_CSV_SECONDS_PATTERN = rf"\Aoutput_{_TIMESTAMP_PATTERN}\.csv\z"
_JSON_MICROS_PATTERN = rf"(?s)\A.*_{_TIMESTAMP_PATTERN}_(\d{{6}})\.json\z"


def kind_folder(kind: str) -> str:
    if kind not in KINDS:
        raise ValueError(f"The kind of a landed file is one of {KINDS}, not {kind!r}")
    return f"{PREFIX}/{kind}"


def format_run_timestamp(run_ts: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss_ffffff``."""
    digits = rpad(regexp_replace(run_ts.cast("string"), r"\D", ""), 20, "0")
    return regexp_replace(digits, r"(\d{8})(\d{6})(\d{6})", "$1_$2_$3")


def build_output_name(run_ts: Column) -> Column:
    return concat(lit("output_"), format_run_timestamp(run_ts), lit(".csv"))


def build_payload_name(city_id: Column, run_ts: Column) -> Column:
    city = coalesce(city_id.cast("string"), lit("unknown"))
    return concat(city, lit("_"), format_run_timestamp(run_ts), lit(".json"))


def object_key(kind: str, landing_date: Column, name: Column) -> Column:
    """Build a file's path relative to the landing zone root."""
    partition_value = coalesce(landing_date.cast("string"), lit(UNDATED))
    return concat(lit(f"{kind_folder(kind)}/dt="), partition_value, lit("/"), name)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def landing_date(path: Column) -> Column:
    """Parse the date from a file's parent ``dt=yyyy-MM-dd`` partition directory; null if it doesn't match."""
    return regexp_extract(
        path, r"(?:\A|/)dt=((?!0000)\d{4}-\d\d-\d\d)/[^/]*\z", 1
    ).try_cast("date")


def _extract_timestamp(name: Column, pattern: str, fraction: str) -> Column:
    return when(
        name.rlike(pattern),
        parse_time(regexp_replace(name, pattern, "$1-$2-$3 $4:$5:$6" + fraction)),
    )


def parse_output_timestamp(name: Column) -> Column:
    """Parse the run timestamp from an output file name, including the legacy whole-second format; null if invalid."""
    return coalesce(
        _extract_timestamp(name, _CSV_MICROS_PATTERN, ".$7"),
        _extract_timestamp(name, _CSV_SECONDS_PATTERN, ""),
    )


def classify_output_name(name: Column) -> Column:
    """Classify an output file name by its timestamp format: ``micros``, ``seconds`` or ``invalid``."""
    return (
        when(parse_output_timestamp(name).isNull(), "invalid")
        .when(name.rlike(_CSV_MICROS_PATTERN), "micros")
        .otherwise("seconds")
    )


def parse_payload_timestamp(name: Column) -> Column:
    """Parse the run timestamp from the end of a JSON file name; null if missing or invalid."""
    return _extract_timestamp(name, _JSON_MICROS_PATTERN, ".$7")
