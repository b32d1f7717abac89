"""Scans and sinks for the tables in a dataset folder. All input a scan rejects is reported under ``report_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slotcast.functions import names
from slotcast.functions.json_values import array_length, extract_integer_text, json_type
from slotcast.functions.times import TimestampLike, at
from slotcast.session import materialize, scratch_folder
from slotcast.sources import csv_files
from slotcast.sources.dataset import read_raw, read_table
from slotcast.sources.json_files import load_documents
from slotcast.sources.landing import LandingZone
from slotcast.sources.tables import BatchTable

LOAD_TIME = "2026-03-22 08:00:00"


def _read_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "csv_files")
    return files.filter(names.landing_date(col("path")).isNotNull()).select(
        "path", "content"
    )


def validate_csv_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report everything that a positional CSV load would reject, without writing any data."""
    return csv_files.list_problems(
        csv_files.parse_by_position(_read_dated_files(spark, data_dir))
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each landed file's header and the raw table's columns."""
    return csv_files.header_drift(read_table(spark, data_dir, "csv_files"))


def profile_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null tokens NA and -999 per column, to help decide where they are real values that must be kept."""
    return csv_files.count_nullified_fields(_read_dated_files(spark, data_dir))


def scan_json_documents(
    spark: SparkSession,
    data_dir: str,
    loaded_at: TimestampLike = LOAD_TIME,
    report_dir: str | None = None,
) -> DataFrame:
    """Load the landed JSON files into a document table and return a summary row for each stored document."""
    documents_table = BatchTable(spark, scratch_folder(spark, "documents"))
    load_documents(
        read_table(spark, data_dir, "json_files"),
        documents_table,
        loaded_at,
        report_dir,
    )
    payload = col("payload")
    return documents_table.read().select(
        "source_file",
        "position",
        "loaded_at",
        json_type(payload).alias("json_type"),
        extract_integer_text(payload, "$.city.id").try_cast("bigint").alias("city_id"),
        array_length(payload, "$.list").alias("entries"),
    )


def land_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV, partitioned by fetch date, and read the files back."""
    landing = LandingZone(spark, scratch_folder(spark, "landing"))
    raw_df = read_raw(spark, data_dir)
    landing.land_rows(
        raw_df, col("source_file_ts").cast("date"), lit("export.csv"), lit("all")
    )
    return landing.landed_rows()
