"""Queries that build the models from the raw table in a dataset directory.

Queries that persist a table write it to scratch storage and return the data read back from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from slotcast.functions.times import TimestampLike, at
from slotcast.ingest.history import get_first_load_times
from slotcast.models import cities, forecasts, staging
from slotcast.operators.history import join_point_in_time
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize, scratch_folder
from slotcast.sources.dataset import publish_to_scratch, read_raw, read_table
from slotcast.sources.tables import Table

REPORT_TIME = "2026-03-21 13:30:00"


def stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with UTC timestamps, fixed-precision decimals and trimmed strings."""
    return staging.cast_raw_columns(read_raw(spark, data_dir))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each slot, cast to staging types, with the number of rows tied on ingestion time."""
    return staging.stage_with_ties(read_raw(spark, data_dir))


def incremental_staging(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[TimestampLike] = ("2026-03-08", "2026-03-18"),
) -> DataFrame:
    """Build the staging table incrementally, applying batches of raw rows in file load order.

    Each of ``batch_ends`` is an exclusive cutoff. A final batch holds the rest, including files with no load history.
    """
    store = staging.StagingStore(spark, scratch_folder(spark, "staging"))
    batch_cases = (
        when(col("loaded_at") < at(end), batch_id)
        for batch_id, end in enumerate(batch_ends)
    )
    load_times = broadcast_if_small(
        get_first_load_times(read_table(spark, data_dir, "load_history"))
    )
    raw = read_raw(spark, data_dir).join(load_times, "source_file_name", "left")
    batch_expr = coalesce(*batch_cases, lit(len(batch_ends)))
    batched_df = materialize(
        raw.withColumn("batch", batch_expr), "batches", by=["batch"]
    )
    for batch_id in range(len(batch_ends) + 1):
        store.apply(batched_df.filter(col("batch") == batch_id), f"loads-{batch_id}")
    return store.read()


def forecast_as_of(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[TimestampLike] = (
        "2026-03-06",
        "2026-03-12",
        "2026-03-16",
        "2026-03-22",
    ),
) -> DataFrame:
    """Return the forecasts as of each given timestamp, ignoring rows ingested after it."""
    columns = (
        "main_temp",
        "main_humidity",
        "wind_speed",
        "pop",
        "rain_3h",
        "snow_3h",
        "weather_main",
        "ingested_at",
    )
    return staging.stage_as_of(read_raw(spark, data_dir), moments, columns)


def enrich_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecasts with their temperature band, wind band and precipitation type."""
    return forecasts.enrich(
        staging.stage(read_raw(spark, data_dir), forecasts.ENRICHED_COLUMNS)
    )


def current_conditions(
    spark: SparkSession, data_dir: str, now: TimestampLike = REPORT_TIME
) -> DataFrame:
    """Return the enriched forecast nearest to ``now`` for each city."""
    candidates = staging.filter_versions_near(
        read_raw(spark, data_dir), now, forecasts.CURRENT_TOLERANCE
    )
    return forecasts.nearest_forecasts(
        staging.stage(candidates, ("dt_utc", *forecasts.CURRENT_COLUMNS)), at(now)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest forecasts by city and day into extremes, means and precipitation totals."""
    fact_df = staging.stage(read_raw(spark, data_dir), forecasts.SUMMARY_INPUTS)
    return publish_to_scratch(forecasts.summarize_days(fact_df), "daily-summary")


def full_refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all raw rows."""
    fact_table = forecasts.fact_table(spark, scratch_folder(spark, "fact"))
    forecasts.rebuild_fact(fact_table, read_raw(spark, data_dir))
    return fact_table.read()


def incremental_slice(
    spark: SparkSession, data_dir: str, last_build: TimestampLike = "2026-03-20"
) -> DataFrame:
    """Return the rows the next incremental build would merge into a fact table last built at ``last_build``."""
    raw = read_raw(spark, data_dir)
    return staging.stage(
        forecasts.filter_since_watermark(raw, staging.ingested_before(raw, last_build)),
        forecasts.FACT_COLUMNS,
    )


def upsert_forecast_fact(
    spark: SparkSession,
    data_dir: str,
    earlier_builds: Sequence[TimestampLike] = ("2026-03-08", "2026-03-20"),
) -> DataFrame:
    """Return the fact table after an incremental build at each given timestamp and a final one over all raw rows."""
    raw = read_raw(spark, data_dir)
    fact_table = forecasts.fact_table(spark, scratch_folder(spark, "fact"))
    for build_time in earlier_builds:
        forecasts.update_fact(fact_table, staging.ingested_before(raw, build_time))
    forecasts.update_fact(fact_table, raw)
    return fact_table.read()


def append_new_columns(
    spark: SparkSession,
    data_dir: str,
    added_at: TimestampLike = "2026-03-12",
    added: Sequence[str] = ("pop",),
) -> DataFrame:
    """Evolve the fact table's schema between two builds. The new columns are null in rows that aren't merged again."""
    raw = read_raw(spark, data_dir)
    fact_table = forecasts.fact_table(spark, scratch_folder(spark, "fact"))
    forecasts.update_fact(fact_table, staging.ingested_before(raw, added_at))
    forecasts.update_fact(fact_table, raw, (*forecasts.FACT_COLUMNS, *added))
    return fact_table.read()


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city, with attributes from the slot with the latest forecast time."""
    return publish_to_scratch(
        cities.build_city_dimension_from_raw(read_raw(spark, data_dir)),
        "city-dimension",
    )


def distinct_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's distinct names and populations across the latest forecasts."""
    return cities.distinct_attributes(
        staging.stage(read_raw(spark, data_dir), cities.ATTRIBUTE_COLUMNS)
    )


def snapshot_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of city names and populations from a snapshot at the end of each load day."""
    raw = read_raw(spark, data_dir)
    schema = cities.derive_city_history(raw.limit(0)).schema.toDDL()
    history_table = Table(spark, scratch_folder(spark, "city-history"), schema)
    cities.replay_daily_snapshots(history_table, raw)
    return history_table.read()


def fact_with_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to the city name and population that were valid at the forecast time."""
    raw = read_raw(spark, data_dir)
    slots = staging.stage_non_null_slots(raw, ["main_temp"])
    is_current = when(col("valid_from").isNotNull(), col("valid_to").isNull())
    return join_point_in_time(
        slots, cities.derive_city_history(raw), "city_id", "dt_utc"
    ).select(
        *slots.columns,
        *cities.TRACKED_COLUMNS,
        "valid_from",
        is_current.alias("is_current"),
    )
