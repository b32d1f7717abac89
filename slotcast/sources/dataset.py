"""Dataset layout: one ``<name>.parquet`` file or folder per pipeline stage, from the API to the raw table."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.schema import (
    ANSWER_SCHEMA,
    LANDED_FILE_SCHEMA,
    LOAD_HISTORY_SCHEMA,
    RAW_SCHEMA,
)
from slotcast.session import limit_split_size, scratch_folder
from slotcast.sources.tables import Table

SCHEMAS = {
    "locations": "location_id bigint, place string",
    "extract_runs": "dag_run_id string, run_type string, run_ts timestamp_ntz, landing_date date",
    "api_responses": ANSWER_SCHEMA,
    "json_files": "path string, modified_at timestamp_ntz, content string",
    "csv_files": LANDED_FILE_SCHEMA,
    "load_history": LOAD_HISTORY_SCHEMA,
    "raw_forecasts": RAW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table in splits small enough for a task to sort in memory."""
    limit_split_size(spark)
    return read_table(spark, data_dir, "raw_forecasts")


def publish_to_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write a query result to a scratch table and read it back, leaving the dataset unchanged."""
    table = Table(df.sparkSession, scratch_folder(df.sparkSession, name))
    table.replace(df)
    return table.read()
