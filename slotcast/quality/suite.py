"""The standard suite of 53 data quality checks for the six models."""

from functools import cache

from pyspark.sql.functions import col

from slotcast.functions.labels import PRECIP_TYPES, TEMPERATURE_BANDS, WIND_BANDS
from slotcast.operators import checks
from slotcast.operators.checks import WARN, Check

# Non-nullable columns and unique keys, by model.
REQUIRED_COLUMNS = {
    "staging": (
        "dt_utc",
        "city_id",
        "local_dt",
        "city_name",
        "city_country",
        "main_temp",
        "main_humidity",
        "weather_main",
        "ingested_at",
    ),
    "enriched": (
        "city_id",
        "local_dt",
        "temp_category",
        "wind_category",
        "precip_type",
    ),
    "city_dimension": ("city_id", "city_name", "city_country"),
    "daily_summary": ("forecast_date", "city_id", "city_name", "city_country"),
    "fact": (
        "local_dt",
        "city_id",
        "city_name",
        "city_country",
        "main_temp",
        "main_humidity",
        "wind_speed",
        "weather_main",
        "weather_id",
        "ingested_at",
    ),
    "current_conditions": (
        "city_id",
        "city_name",
        "city_country",
        "local_dt",
        "main_temp",
    ),
}
UNIQUE_COLUMNS = {"city_dimension": "city_id", "current_conditions": "city_id"}
UNIQUE_COMBINATIONS = {
    "staging": ("city_id", "dt_utc"),
    "fact": ("city_id", "local_dt"),
    "daily_summary": ("city_id", "forecast_date"),
}

# Inclusive bounds for the percentage, probability and wind direction columns in staging.
ACCEPTED_RANGES = {
    "main_humidity": (0, 100),
    "clouds_all": (0, 100),
    "pop": (0, 1),
    "wind_deg": (0, 360),
}

# The API's weather condition groups, and the accepted values for each label column.
CONDITIONS = (
    "Ash",
    "Clear",
    "Clouds",
    "Drizzle",
    "Dust",
    "Fog",
    "Haze",
    "Mist",
    "Rain",
    "Sand",
    "Smoke",
    "Snow",
    "Squall",
    "Thunderstorm",
    "Tornado",
)
ACCEPTED_VALUES = {
    ("staging", "sys_pod"): ("d", "n"),
    ("staging", "weather_main"): CONDITIONS,
    ("enriched", "temp_category"): TEMPERATURE_BANDS.labels,
    ("enriched", "wind_category"): WIND_BANDS.labels,
    ("enriched", "precip_type"): PRECIP_TYPES,
}


@cache
def forecast_checks() -> tuple[Check, ...]:
    """Return the standard suite. Negative wind speeds only warn; every other failure stops the build."""
    temp = col("main_temp")
    return (
        *(
            checks.not_null(model, column)
            for model, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(checks.unique(model, column) for model, column in UNIQUE_COLUMNS.items()),
        *(
            checks.unique_combination(model, columns)
            for model, columns in UNIQUE_COMBINATIONS.items()
        ),
        *(
            checks.accepted_values(model, column, values)
            for (model, column), values in ACCEPTED_VALUES.items()
        ),
        *(
            checks.accepted_range("staging", column, *bounds)
            for column, bounds in ACCEPTED_RANGES.items()
        ),
        checks.relationships("fact", "city_id", "city_dimension", "city_id"),
        checks.non_negative("fact", "wind_speed", severity=WARN, store_failures=True),
        Check(
            "fact",
            "temp_bounds",
            ("main_temp",),
            (temp < col("main_temp_min")) | (temp > col("main_temp_max")),
        ),
    )


def select_checks(*check_types: str, model: str | None = None) -> list[Check]:
    """Return the standard checks of the given types, optionally filtered by model."""
    return [
        check
        for check in forecast_checks()
        if check.check_type in check_types and model in (None, check.model)
    ]


def staging_row_checks() -> list[Check]:
    """Return the staging checks that can be evaluated on a single typed row."""
    return select_checks(
        "not_null", "accepted_range", "accepted_values", model="staging"
    )


def checked_columns(selected_checks: list[Check]) -> tuple[str, ...]:
    return tuple(
        dict.fromkeys(column for check in selected_checks for column in check.columns)
    )
