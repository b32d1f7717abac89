"""Build repaired and deduplicated copies of the raw table. The raw table itself is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from slotcast.models.staging import (
    SLOT_KEY_COLUMNS,
    raw_names,
    cast_raw_columns,
    typed,
    filter_non_null_slots,
)
from slotcast.models.versions import (
    RAW_SLOT_KEY_COLUMNS,
    newest_first,
    version_order_columns,
    version,
)
from slotcast.operators.checks import fails_any_check, broken_checks
from slotcast.operators.grouping import aggregate_in_ranges
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.ranking import first_per_key
from slotcast.quality.suite import checked_columns, staging_row_checks
from slotcast.schema import CITY_COLUMNS, FLAT_COLUMNS, LINEAGE_COLUMNS, RAW_COLUMNS
from slotcast.session import materialize

# Rows that match on all of these columns are treated as the same forecast.
FINGERPRINT_COLUMNS = [
    "dt",
    "main_temp",
    "main_pressure",
    "main_humidity",
    "wind_speed",
]


def _flag_invalid_rows(raw: DataFrame) -> DataFrame:
    """Validate each raw row's typed values, adding ``is_bad`` and the failed check names in ``broken_checks``."""
    checks = staging_row_checks()
    typed_df = raw.select(
        struct(*RAW_COLUMNS).alias("raw"),
        *(typed(c).alias(c) for c in checked_columns(checks)),
    )
    failed_checks = broken_checks(checks, lambda check: lit(check.name))
    return typed_df.select(
        "raw.*",
        fails_any_check(checks).alias("is_bad"),
        failed_checks.alias("broken_checks"),
    )


def bad_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail a row-level staging check, with the check names in ``broken_checks``."""
    return _flag_invalid_rows(raw).filter("is_bad").drop("is_bad")


def latest_valid_forecasts(
    raw: DataFrame, quarantine: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return each slot's latest valid row, typed, with its count of quarantined rows and whether any is newer.

    The latest valid and latest invalid rows of a slot are selected independently and then compared.
    """
    order_columns = version_order_columns(
        raw_names((*columns, *checked_columns(staging_row_checks())))
    )
    order = newest_first(order_columns)
    invalid = filter_non_null_slots(quarantine)
    latest_valid = first_per_key(
        _flag_invalid_rows(raw).filter(~col("is_bad")), RAW_SLOT_KEY_COLUMNS, order
    )
    latest_invalid = first_per_key(invalid, RAW_SLOT_KEY_COLUMNS, order).select(
        *RAW_SLOT_KEY_COLUMNS, version(order_columns).alias("bad_version")
    )
    quarantine_stats = latest_invalid.join(
        invalid.groupBy(*RAW_SLOT_KEY_COLUMNS).count(), RAW_SLOT_KEY_COLUMNS
    )
    forecasts = latest_valid.join(
        quarantine_stats, RAW_SLOT_KEY_COLUMNS, "left"
    ).withColumns(
        {
            "quarantined": zeroifnull("count"),
            "fell_back": (col("bad_version") > version(order_columns)).eqNullSafe(True),
        }
    )
    return cast_raw_columns(
        forecasts, (*SLOT_KEY_COLUMNS, *columns, "quarantined", "fell_back")
    )


def match_cities(raw: DataFrame) -> DataFrame:
    """Return the rows with a null ``city_id``, with their ``candidates`` count and the ``match`` if it is unique.

    A candidate is a city that has a row with the same fingerprint. The match is a struct of the city columns from
    the latest such row. Matches are aggregated to one row per fingerprint first to avoid join fan-out.
    """
    missing_city_rows = raw.filter(col("city_id").isNull())
    fingerprints = broadcast_if_small(
        missing_city_rows.select(*FINGERPRINT_COLUMNS).dropna().distinct()
    )
    candidates = raw.filter(col("city_id").isNotNull()).join(
        fingerprints, FINGERPRINT_COLUMNS, "left_semi"
    )
    matches = materialize(
        first_per_key(
            candidates, [*FINGERPRINT_COLUMNS, "city_id"], newest_first(CITY_COLUMNS)
        )
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            count("*").alias("candidates"),
            when(count("*") == 1, F.max(struct(*CITY_COLUMNS))).alias("match"),
        ),
        "city-matches",
    )
    return missing_city_rows.join(
        broadcast_if_small(matches), FINGERPRINT_COLUMNS, "left"
    ).select(*RAW_COLUMNS, coalesce("candidates", lit(0)).alias("candidates"), "match")


def fill_missing_cities(raw: DataFrame, matched: DataFrame) -> DataFrame:
    """Return all raw rows, filling in the city columns where ``match_cities`` found an unambiguous match."""
    match = col("match")
    patched = matched.withColumns(
        {c: when(match.isNotNull(), match[c]).otherwise(col(c)) for c in CITY_COLUMNS}
    )
    return raw.filter(col("city_id").isNotNull()).unionByName(
        patched.select(*RAW_COLUMNS)
    )


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """Deduplicate on the flat columns, keeping the latest lineage, first ingestion time and number of copies."""
    return aggregate_in_ranges(raw, RAW_SLOT_KEY_COLUMNS, _merge_duplicates)


def _merge_duplicates(raw: DataFrame) -> DataFrame:
    lineage = version(LINEAGE_COLUMNS)
    return (
        raw.groupBy(*FLAT_COLUMNS)
        .agg(
            F.max(lineage).alias("newest"),
            F.min("ingested_at").alias("first_ingested_at"),
            count("*").alias("copies"),
        )
        .select(
            *FLAT_COLUMNS,
            *(f"newest.{name}" for name in LINEAGE_COLUMNS),
            "first_ingested_at",
            "copies",
        )
    )
