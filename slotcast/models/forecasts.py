"""Models at forecast or daily grain: the enriched view, the fact table, the daily summary and current conditions."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, lit

from slotcast.functions.labels import TEMPERATURE_BANDS, WIND_BANDS, precip_type
from slotcast.functions.measures import integer_mean, mean, total
from slotcast.functions.times import as_utc, at
from slotcast.models.staging import stage
from slotcast.operators.merge import upsert
from slotcast.operators.ranking import first_per_key
from slotcast.session import cached
from slotcast.sources.tables import Table, day_partition_name

# The columns that each model selects from staging, in output order.
ENRICHED_COLUMNS = (
    "local_dt",
    "city_id",
    "city_name",
    "city_country",
    "main_temp",
    "main_temp_min",
    "main_temp_max",
    "main_feels_like",
    "main_humidity",
    "wind_speed",
    "wind_gust",
    "clouds_all",
    "rain_3h",
    "snow_3h",
    "weather_main",
    "weather_description",
    "weather_id",
    "pop",
)
FACT_COLUMNS = (
    "local_dt",
    "city_country",
    "city_name",
    "city_id",
    "main_temp",
    "main_temp_min",
    "main_temp_max",
    "main_feels_like",
    "main_humidity",
    "clouds_all",
    "rain_3h",
    "snow_3h",
    "wind_speed",
    "wind_gust",
    "weather_main",
    "weather_description",
    "weather_id",
    "ingested_at",
)
CURRENT_COLUMNS = (
    "local_dt",
    "city_id",
    "city_name",
    "city_country",
    "main_temp",
    "main_feels_like",
    "main_humidity",
    "wind_speed",
    "wind_gust",
    "clouds_all",
    "rain_3h",
    "snow_3h",
    "weather_main",
    "weather_description",
    "pop",
)
SUMMARY_INPUTS = (
    "local_dt",
    "city_id",
    "city_name",
    "city_country",
    "main_temp",
    "main_temp_min",
    "main_temp_max",
    "main_feels_like",
    "main_humidity",
    "wind_speed",
    "clouds_all",
    "rain_3h",
    "snow_3h",
)

FACT_KEY = ("city_id", "local_dt")
CURRENT_TOLERANCE = timedelta(hours=4)
_INITIAL_WATERMARK = datetime(1900, 1, 1)


@cache
def _label_columns() -> dict[str, Column]:
    return {
        "temp_category": TEMPERATURE_BANDS.label(col("main_temp")),
        "wind_category": WIND_BANDS.label(col("wind_speed")),
        "precip_type": precip_type(col("rain_3h"), col("snow_3h")),
    }


def with_labels(df: DataFrame) -> DataFrame:
    """Add the temperature category, wind category and precipitation type. Labels are never null."""
    return df.withColumns(_label_columns())


def enrich(staging: DataFrame) -> DataFrame:
    """Build the enriched model by selecting the main forecast columns and adding their labels."""
    return with_labels(staging.select(*ENRICHED_COLUMNS))


def nearest_forecasts(staging: DataFrame, now: Column) -> DataFrame:
    """Return each city's labelled forecast nearest to ``now``, within four hours. Ties go to the earlier forecast."""
    in_range = staging.filter(
        col("local_dt").between(
            now - lit(CURRENT_TOLERANCE), now + lit(CURRENT_TOLERANCE)
        )
    )
    order_by = [F.abs(col("local_dt") - now), asc("local_dt"), asc_nulls_last("dt_utc")]
    return with_labels(
        first_per_key(in_range, ["city_id"], order_by).select(*CURRENT_COLUMNS)
    )


def summarize_days(fact: DataFrame) -> DataFrame:
    """Aggregate min/max, means and precipitation totals by UTC day and city. A city renamed that day has a row per name."""
    forecast_date = col("local_dt").cast("date").alias("forecast_date")
    return fact.groupBy(forecast_date, "city_id", "city_name", "city_country").agg(
        F.min("main_temp_min").alias("temp_min"),
        F.max("main_temp_max").alias("temp_max"),
        mean(col("main_temp")).alias("temp_avg"),
        mean(col("main_feels_like")).alias("feels_like_avg"),
        integer_mean(col("main_humidity")).alias("humidity_avg"),
        mean(col("wind_speed")).alias("wind_speed_avg"),
        integer_mean(col("clouds_all")).alias("clouds_avg"),
        total(col("rain_3h")).alias("total_rain"),
        total(col("snow_3h")).alias("total_snow"),
        count("*").alias("forecast_periods"),
    )


def fact_table(spark: SparkSession, path: str) -> Table:
    """Return the fact table. Its key determines the day partition, so merges read and rewrite only affected days."""
    return Table(spark, path, part=day_partition_name(col("local_dt")))


def _compute_watermark(existing_df: DataFrame) -> datetime:
    return existing_df.agg(F.max("ingested_at")).first()[0] or _INITIAL_WATERMARK


def filter_since_watermark(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows ingested at or after the watermark, which is the latest ``ingested_at`` in ``existing_df``.

    The watermark is passed as a literal so that predicate pushdown can skip older files.
    """
    return df.filter(col("ingested_at") >= at(_compute_watermark(existing_df)))


def _get_watermark(fact: Table) -> datetime:
    """Return the watermark. Merges save it in the table metadata, so a scan is only needed after a full overwrite."""
    if "mark" not in fact.note():
        fact.point_to(
            fact, **fact.note(), mark=_compute_watermark(fact.read()).isoformat()
        )
    return as_utc(fact.note()["mark"])


def filter_since_last_build(df: DataFrame, fact: Table) -> DataFrame:
    """Return the rows ingested at or after the fact table's watermark, or all rows if the table doesn't exist yet."""
    return (
        df.filter(col("ingested_at") >= at(_get_watermark(fact)))
        if fact.exists()
        else df
    )


def merge_fact(fact: Table, updates: DataFrame, **note) -> None:
    """Upsert rows into the fact table on city and time. New columns are added to the table's schema."""
    if not fact.exists():
        fact.replace(updates, **note)
        return
    with cached(updates):
        days = dict(
            updates.groupBy(day_partition_name(col("local_dt")))
            .agg(F.max("ingested_at"))
            .collect()
        )
        watermark = max(filter(None, [_get_watermark(fact), *days.values()]))
        fact.replace(
            upsert(fact.read(days), updates, FACT_KEY),
            days,
            mark=watermark.isoformat(),
            **note
        )


def update_fact(
    fact: Table, raw: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> None:
    """Incrementally update the fact table with the rows ingested since its last build.

    Versions are ordered by ingestion time first, so applying the watermark filter *before* staging gives the same
    rows as applying it afterwards, and older files are never read.
    """
    merge_fact(fact, stage(filter_since_last_build(raw, fact), columns))


def rebuild_fact(
    fact: Table, raw: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> None:
    """Rebuild the fact table from all raw data. This picks up late-arriving files that fall behind the watermark."""
    fact.replace(stage(raw, columns))
