"""Fetch, flatten and load queries over the tables in a dataset directory.

Loads append to a scratch raw table seeded from the dataset's raw table. The dataset itself is never modified.
Anything a query rejects is listed in full under its ``report_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.times import TimestampLike
from slotcast.ingest import answers, history, payloads
from slotcast.ingest.backfill import backfill, list_findings
from slotcast.ingest.raw_store import RawStore
from slotcast.ingest.replay import replay
from slotcast.ingest.strict_load import load_dates
from slotcast.operators.joins import broadcast_if_small, null_safe_join
from slotcast.session import materialize, scratch_folder, create_small_dataframe
from slotcast.sources import api
from slotcast.sources.dataset import read_raw, read_table
from slotcast.sources.json_files import allow_duplicate_keys, with_document
from slotcast.sources.landing import LandingZone
from slotcast.sources.queries import LOAD_TIME
from slotcast.sources.tables import BatchTable


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the API responses. Bodies compress so well that input split size is a poor estimate of the work,
    so rows are rebalanced into evenly sized partitions first."""
    allow_duplicate_keys(spark)
    return with_document(
        read_table(spark, data_dir, "api_responses").hint("rebalance"), "body"
    )


def _create_raw_store(spark: SparkSession, data_dir: str) -> RawStore:
    raw_rows = read_raw(spark, data_dir)
    load_history = read_table(spark, data_dir, "load_history")
    return RawStore(
        spark,
        scratch_folder(spark, "raw"),
        earlier_rows=raw_rows,
        earlier_history=load_history,
    )


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the responses for every recorded run, and report the outcome for each location."""
    allow_duplicate_keys(spark)
    recorded_responses = read_table(spark, data_dir, "api_responses")
    run_ids = [
        row.dag_run_id
        for row in recorded_responses.select("dag_run_id").distinct().collect()
    ]
    table = BatchTable(
        spark, scratch_folder(spark, "answers"), answers.STORED_RESPONSE_SCHEMA
    )
    stored_responses = answers.fetch_attempt_if_missing(
        table, api.recorded(recorded_responses), run_ids
    )
    return answers.report_requests(
        stored_responses, read_table(spark, data_dir, "locations")
    )


def validate_payloads(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the first structural validation error in each response body. If ``strict``, raise on any invalid payload."""
    responses = _read_parsed_responses(spark, data_dir)
    if strict:
        payloads.require_valid(responses, "response_id")
    return payloads.validate(responses, ["response_id", "dag_run_id"])


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, the payload fields with no flat column and the flat columns missing from every entry."""
    return payloads.field_drift(_read_parsed_responses(spark, data_dir), "dag_run_id")


def flatten_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flattening losses per run: entries without a timestamp, extra conditions, and rounded or invalid numbers."""
    return payloads.count_flatten_losses(
        _read_parsed_responses(spark, data_dir), "dag_run_id"
    )


def replay_raw_json(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Rebuild flattened rows with lineage columns from the landed JSON files, without calling the API."""
    landing = LandingZone(spark, scratch_folder(spark, "replay"))
    return replay(read_table(spark, data_dir, "json_files"), landing, "all", report_dir)


def load_partition_once(
    spark: SparkSession, data_dir: str, loaded_at: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Load each landing date's new files with the strict loader, then rerun the load to show it is idempotent."""
    files = read_table(spark, data_dir, "csv_files")
    store = _create_raw_store(spark, data_dir)
    first_results = load_dates(files, store, loaded_at)
    repeat_results = load_dates(files, store, loaded_at)
    return create_small_dataframe(
        spark,
        [
            (*first, repeat.rows_loaded)
            for first, repeat in zip(first_results, repeat_results, strict=True)
        ],
        "landing_date date, status string, new_files bigint, bad_files bigint, files_loaded bigint, "
        "rows_loaded bigint, repeat_rows_loaded bigint",
    )


def force_reload_partition(
    spark: SparkSession, data_dir: str, loaded_at: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Force-reload every landing date with no invalid files, and count each affected file's rows and slots before and after."""
    store = _create_raw_store(spark, data_dir)
    existing_rows = store.rows()
    load_dates(read_table(spark, data_dir, "csv_files"), store, loaded_at, force=True)
    added_rows = store.rows_of(store.loads())
    affected_files = broadcast_if_small(
        added_rows.select("source_file_name").distinct()
    )
    existing_rows = null_safe_join(
        existing_rows, affected_files, ["source_file_name"], "left_semi"
    )
    return history.compare_counts(existing_rows, added_rows)


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is still eligible for the strict and lenient loaders."""
    files = read_table(spark, data_dir, "csv_files")
    load_history = read_table(spark, data_dir, "load_history")
    return history.get_file_states(files, load_history, read_raw(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, row and error counts per run, and whether the run loaded any rows."""
    load_history = read_table(spark, data_dir, "load_history")
    runs = read_table(spark, data_dir, "extract_runs")
    return history.summarize_loads(load_history, runs)


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row count across landed files, the load history and the raw table."""
    files = read_table(spark, data_dir, "csv_files")
    load_history = read_table(spark, data_dir, "load_history")
    return history.reconcile(files, load_history, read_raw(spark, data_dir))


def parse_file_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the run timestamp in each file name and count the raw rows whose lineage doesn't match it."""
    return history.check_file_times(
        read_table(spark, data_dir, "csv_files"), read_raw(spark, data_dir)
    )
