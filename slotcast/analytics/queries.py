"""Analytics queries over a dataset's raw table. Each query stages only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.analytics import geography, outlook, revisions
from slotcast.functions.labels import precip_type
from slotcast.models.cities import build_city_dimension_from_raw
from slotcast.models.staging import stage, stage_non_null_slots
from slotcast.sources.dataset import read_raw

MEASURES = ("main_temp", "main_humidity", "wind_speed")

_PRECIPITATION = ("rain_3h", "snow_3h")
_TEMPERATURES = ("main_temp", "main_temp_min", "main_temp_max")


def forecasts_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each slot and lead day."""
    columns = (
        "main_temp",
        "main_humidity",
        "clouds_all",
        "wind_speed",
        "pop",
        "sys_pod",
        *_PRECIPITATION,
    )
    forecasts = revisions.get_latest_forecasts_by_lead(
        read_raw(spark, data_dir), columns
    )
    return forecasts.withColumn(
        "precip_type", precip_type(*map(col, _PRECIPITATION))
    ).drop(*_PRECIPITATION)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of earlier forecasts against the lead day 0 forecast, by measure and lead day."""
    return revisions.compute_errors_by_lead(read_raw(spark, data_dir), MEASURES)


def precip_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precipitation probabilities with how often the lead day 0 forecast has precipitation."""
    return revisions.compute_calibration(read_raw(spark, data_dir))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecasts by each city's local date instead of the UTC date."""
    slots = stage_non_null_slots(
        read_raw(spark, data_dir), ("city_timezone", *_TEMPERATURES, *_PRECIPITATION)
    )
    return outlook.summarize_local_days(slots)


def country_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecasts by country and day, with temperature weighted by population."""
    raw = read_raw(spark, data_dir)
    city_dim = build_city_dimension_from_raw(
        raw, ("city_id", "city_country", "city_population")
    )
    return outlook.summarize_countries(
        stage(raw, ("city_id", "local_dt", *_TEMPERATURES, *_PRECIPITATION)), city_dim
    )


def daily_extremes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` hottest, coldest, windiest and wettest cities."""
    columns = ("city_id", "local_dt", "wind_speed", *_TEMPERATURES, *_PRECIPITATION)
    return outlook.rank_extremes(stage(read_raw(spark, data_dir), columns), top_n)


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive slots with forecast rain or snow."""
    return outlook.find_wet_spells(
        stage_non_null_slots(read_raw(spark, data_dir), ("wind_speed", *_PRECIPITATION))
    )


def rolling_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour rain, snow and temperature range for each slot."""
    return outlook.compute_rolling_24h_metrics(
        stage_non_null_slots(read_raw(spark, data_dir), ("main_temp", *_PRECIPITATION))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per country, as a baseline for range checks."""
    staging = stage(read_raw(spark, data_dir), ("city_country", *MEASURES))
    return outlook.estimate_quantiles(staging, "city_country", MEASURES)


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, radius_km: float = 50, tolerance: float = 15
) -> DataFrame:
    """Compare each temperature with nearby cities at the same timestamp, to catch outliers that pass range checks."""
    raw = read_raw(spark, data_dir)
    city_dim = build_city_dimension_from_raw(raw, geography.POSITION_COLUMNS)
    return geography.compare_with_neighbours(
        stage_non_null_slots(raw, ["main_temp"]), city_dim, radius_km, tolerance
    )


def nearby_city_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 25
) -> DataFrame:
    """Group nearby cities into connected components, to find locations that cover the same area."""
    columns = (*geography.POSITION_COLUMNS, "city_population")
    return geography.group_nearby_cities(
        build_city_dimension_from_raw(read_raw(spark, data_dir), columns), radius_km
    )


def precipitation_systems(
    spark: SparkSession, data_dir: str, radius_km: float = 50
) -> DataFrame:
    """Track forecast rain and snow across neighbouring cities and consecutive slots."""
    raw = read_raw(spark, data_dir)
    city_dim = build_city_dimension_from_raw(raw, geography.POSITION_COLUMNS)
    return geography.track_precipitation_systems(
        stage_non_null_slots(raw, _PRECIPITATION), city_dim, radius_km
    )
