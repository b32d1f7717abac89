"""Daily, country and rolling summaries of the latest forecasts. Each takes staging or a subset of its columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from slotcast.functions.labels import is_wet
from slotcast.functions.measures import mean, total
from slotcast.functions.times import DAY_SECONDS
from slotcast.models.staging import SLOT_KEY_COLUMNS
from slotcast.operators.ranking import top_n_per_key
from slotcast.operators.sequences import find_streaks, with_rolling
from slotcast.schema import MEASURE_TYPE, SLOT_SECONDS

_MAX_UTC_OFFSET = 18 * 3600
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _has_precipitation() -> Column:
    return is_wet(col("rain_3h"), col("snow_3h"))


def _aggregate_city_days(staging: DataFrame, *aggregates: Column) -> DataFrame:
    forecast_date = col("local_dt").cast("date").alias("forecast_date")
    return (
        staging.dropna(subset=["city_id", "local_dt"])
        .groupBy("city_id", forecast_date)
        .agg(*aggregates)
    )


def summarize_local_days(staging: DataFrame) -> DataFrame:
    """Aggregate forecasts by city and local date. Rows with a null or out-of-range UTC offset are dropped."""
    utc_offset = col("city_timezone")
    return (
        staging.dropna(subset=list(SLOT_KEY_COLUMNS))
        .filter(utc_offset.between(-_MAX_UTC_OFFSET, _MAX_UTC_OFFSET))
        .groupBy(
            "city_id",
            (col("dt_utc") + utc_offset.cast("interval second"))
            .cast("date")
            .alias("local_date"),
        )
        .agg(
            F.min("main_temp_min").alias("temp_min"),
            F.max("main_temp_max").alias("temp_max"),
            mean(col("main_temp")).alias("temp_avg"),
            total(col("rain_3h")).alias("total_rain"),
            total(col("snow_3h")).alias("total_snow"),
            count("*").alias("forecast_periods"),
        )
    )


def summarize_countries(staging: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Compute total and wet city counts, and min, max and population-weighted temperature, per country and day.

    Forecasts are pre-aggregated by city and day before the join to the city dimension.
    """
    city_days = _aggregate_city_days(
        staging,
        bool_or(_has_precipitation()).alias("wet"),
        F.min("main_temp_min").alias("temp_min"),
        F.max("main_temp_max").alias("temp_max"),
        try_divide(F.sum("main_temp").cast("double"), count("main_temp")).alias("temp"),
    )
    weight = when(
        (col("city_population") > 0) & col("temp").isNotNull(),
        col("city_population").cast("double"),
    )
    return (
        city_days.join(city_dim, "city_id")
        .groupBy("city_country", "forecast_date")
        .agg(
            count("*").alias("cities"),
            count_if("wet").alias("wet_cities"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            (F.sum(weight * col("temp")) / F.sum(weight)).alias("weighted_temp"),
        )
    )


def rank_extremes(staging: DataFrame, top_n: int) -> DataFrame:
    """Rank each day's ``top_n`` hottest, coldest, windiest and wettest cities, breaking ties by smallest city id."""
    precipitation = (total(col("rain_3h")) + total(col("snow_3h"))).try_cast(
        MEASURE_TYPE
    )
    city_days = _aggregate_city_days(
        staging,
        F.max("main_temp_max").alias("hottest"),
        F.min("main_temp_min").alias("coldest"),
        F.max("wind_speed").alias("windiest"),
        when(precipitation > 0, precipitation).alias("wettest"),
    )
    unpivoted = city_days.unpivot(
        ["city_id", "forecast_date"], None, "category", "value"
    ).dropna()
    sort_key = when(col("category") == "coldest", col("value")).otherwise(-col("value"))
    ranked = top_n_per_key(
        unpivoted, ["forecast_date", "category"], [sort_key, col("city_id")], top_n
    )
    return ranked.select("forecast_date", "category", "position", "city_id", "value")


def find_wet_spells(slots: DataFrame) -> DataFrame:
    """Find each city's streaks of consecutive wet slots, with precipitation totals and peak wind speed."""
    aggregations = {"rain_3h": F.sum, "snow_3h": F.sum, "wind_speed": F.max}
    return find_streaks(
        slots.filter(_has_precipitation()),
        ["city_id"],
        "dt_utc",
        SLOT_SECONDS,
        aggregations,
    ).select(
        "city_id",
        col("first_time").alias("first_slot"),
        col("last_time").alias("last_slot"),
        col("length").alias("slots"),
        zeroifnull("rain_3h").try_cast(MEASURE_TYPE).alias("total_rain"),
        zeroifnull("snow_3h").try_cast(MEASURE_TYPE).alias("total_snow"),
        col("wind_speed").alias("peak_wind"),
    )


def compute_rolling_24h_metrics(slots: DataFrame) -> DataFrame:
    """Compute trailing 24-hour precipitation and temperature range per slot. Missing slots are not filled in."""

    def build_metrics(window: WindowSpec) -> dict[str, Column]:
        return {
            "slots": count("*").over(window),
            "rain_24h": zeroifnull(F.sum("rain_3h").over(window)).try_cast(
                MEASURE_TYPE
            ),
            "snow_24h": zeroifnull(F.sum("snow_3h").over(window)).try_cast(
                MEASURE_TYPE
            ),
            "temp_swing": (
                F.max("main_temp").over(window) - F.min("main_temp").over(window)
            ).try_cast(MEASURE_TYPE),
        }

    with_metrics = with_rolling(
        slots, ["city_id"], "dt_utc", DAY_SECONDS, build_metrics
    )
    return with_metrics.select(
        *SLOT_KEY_COLUMNS, "slots", "rain_24h", "snow_24h", "temp_swing"
    )


def estimate_quantiles(
    staging: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Estimate each measure's 1st, 50th and 99th percentiles per group, using bounded-size mergeable sketches."""
    values = staging.select(group_col, *(col(name).cast("double") for name in measures))
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        values.unpivot(group_col, None, "measure", "value")
        .dropna(subset=["value"])
        .groupBy(group_col, "measure")
        .agg(
            count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
