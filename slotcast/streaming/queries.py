"""Queries that replay a dataset's tables through the streaming jobs in two batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.schema import FILE_IDENTITY
from slotcast.session import scratch_folder
from slotcast.sources.dataset import read_raw, read_table
from slotcast.streaming.forecasts import (
    FactUpsert,
    StreamingOutlook,
    StreamingDailySummary,
)
from slotcast.streaming.ingest import FileIngest, ReloadDeduplicator
from slotcast.streaming.job import StreamJob, replay_tables
from slotcast.streaming.monitors import (
    FreshnessSessionizer,
    LoadLatencyMonitor,
    QualityMonitor,
)


def _replay(job_class: type[StreamJob], *tables: DataFrame) -> DataFrame:
    spark = tables[0].sparkSession
    return replay_tables(job_class(spark, scratch_folder(spark, "stream")), *tables)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of landed CSV files into the raw table, loading each file exactly once."""
    return _replay(FileIngest, read_table(spark, data_dir, "csv_files"))


def stream_drop_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by forced reloads from a stream of raw rows."""
    return _replay(ReloadDeduplicator, read_raw(spark, data_dir))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw rows into the fact table. Rows may arrive out of order."""
    return _replay(FactUpsert, read_raw(spark, data_dir))


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary from a stream of raw rows. Rows may arrive out of order."""
    return _replay(
        StreamingDailySummary,
        read_raw(spark, data_dir).select(*StreamingDailySummary.INPUTS),
    )


def stream_payloads_to_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's most recently requested forecast, directly from a stream of API responses."""
    return _replay(StreamingOutlook, read_table(spark, data_dir, "api_responses"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows and check failures per ingestion hour."""
    return _replay(
        QualityMonitor, read_raw(spark, data_dir).select(*QualityMonitor.inputs())
    )


def stream_fresh_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's rows by ingestion time. A gap of more than 26 hours ends a session."""
    return _replay(
        FreshnessSessionizer, read_raw(spark, data_dir).select("city_id", "ingested_at")
    )


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's load latency and whether it missed the one-hour deadline."""
    files_df = read_table(spark, data_dir, "csv_files").select(*FILE_IDENTITY)
    return _replay(
        LoadLatencyMonitor, files_df, read_table(spark, data_dir, "load_history")
    )
