"""Column names and types for flattened rows and the raw table."""

from collections.abc import Mapping

# Flattened columns for one forecast entry and its city, in table order. Nested keys are joined with "_".
FLAT_TYPES = {
    "dt": "bigint",
    "visibility": "bigint",
    "pop": "double",
    "dt_txt": "string",
    "main_temp": "double",
    "main_feels_like": "double",
    "main_temp_min": "double",
    "main_temp_max": "double",
    "main_pressure": "bigint",
    "main_sea_level": "bigint",
    "main_grnd_level": "bigint",
    "main_humidity": "bigint",
    "main_temp_kf": "double",
    "main_dew_point": "double",
    "clouds_all": "bigint",
    "wind_speed": "double",
    "wind_deg": "bigint",
    "wind_gust": "double",
    "sys_pod": "string",
    "rain_3h": "double",
    "snow_3h": "double",
    "city_id": "bigint",
    "city_name": "string",
    "city_country": "string",
    "city_population": "bigint",
    "city_timezone": "bigint",
    "city_sunrise": "bigint",
    "city_sunset": "bigint",
    "city_coord_lat": "double",
    "city_coord_lon": "double",
    "weather_id": "bigint",
    "weather_main": "string",
    "weather_description": "string",
    "weather_icon": "string",
}

# Row lineage: source file, fetch time, ingestion time and run ID.
LINEAGE_TYPES = {
    "source_file_name": "string",
    "source_file_ts": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
    "dag_run_id": "string",
}

RAW_TYPES = FLAT_TYPES | LINEAGE_TYPES

FLAT_COLUMNS = tuple(FLAT_TYPES)
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)
RAW_COLUMNS = tuple(RAW_TYPES)
CITY_COLUMNS = tuple(name for name in FLAT_COLUMNS if name.startswith("city_"))

# Composite key of a landed file. If any of these changes, it is treated as a different file.
FILE_IDENTITY = ("path", "etag", "modified_at")

MEASURE_TYPE = "decimal(18,2)"
COORDINATE_TYPE = "decimal(9,6)"

SLOT_SECONDS = 3 * 3600
SLOTS_PER_RUN = 40


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


RAW_SCHEMA = to_ddl(RAW_TYPES)
LANDED_FILE_SCHEMA = (
    "path string, etag string, modified_at timestamp_ntz, content string"
)
LOAD_HISTORY_SCHEMA = (
    "path string, etag string, modified_at timestamp_ntz, loaded_at timestamp_ntz, dag_run_id string, "
    "status string, rows_parsed bigint, rows_loaded bigint, errors_seen bigint"
)
ANSWER_SCHEMA = (
    "response_id bigint, dag_run_id string, location_id bigint, attempt int, requested_at timestamp_ntz, "
    "http_status int, body string"
)
