"""Run the jobs against a dataset folder, replaying its recorded API responses and scheduler runs.

Each query starts with an empty warehouse under ``root``, or in a scratch directory if no root is given.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    when,
    zeroifnull,
)

from slotcast.functions.times import TimestampLike, as_utc, utc_now
from slotcast.ingest.strict_load import load_dates
from slotcast.models import forecasts
from slotcast.models.layers import MODELS, Marts, Model
from slotcast.models.queries import REPORT_TIME
from slotcast.models.staging import ingested_by
from slotcast.operators.conform import union_batches
from slotcast.plans import ingestion
from slotcast.plans.daily import SUCCESS, DailyJob
from slotcast.plans.manual import load_folder, run_manually
from slotcast.plans.refresh import Statuses, build_unchecked, refresh
from slotcast.plans.warehouse import Run, Warehouse
from slotcast.quality.gates import run_volumes
from slotcast.session import scratch_folder, create_small_dataframe
from slotcast.sources import api
from slotcast.sources.dataset import read_raw, read_table

REFRESH_TIMES = tuple(datetime(2026, 3, day, 12) for day in (4, 5, 7, 9, 11, 12, 21))

# The recovery drill interrupts run 3 after landing, run 5 after loading and run 10 after the fact table merge.
RESTART_DRILL = {3: "land", 5: "load", 10: "merge_fact"}

# Fields added to the API response, mapped to their data types.
NEW_FIELDS = {
    "main_uv_index": "bigint",
    "air_source_kind": "string",
    "city_district": "string",
}

# Column summed as each model's control total. Unlisted models use main_temp.
_SUM_COLUMNS = {
    "daily_summary": "temp_avg",
    "city_dimension": "city_population",
    "city_history": "city_population",
}


def _read_runs(
    spark: SparkSession, data_dir: str, run_type: str | None = None
) -> list[Run]:
    """Return the scheduler's runs ordered by start time, optionally filtered by run type."""
    rows = read_table(spark, data_dir, "extract_runs").collect()
    runs = [
        Run(row.dag_run_id, row.run_ts, row.landing_date)
        for row in rows
        if run_type in (None, row.run_type)
    ]
    return sorted(runs, key=lambda run: (run.run_ts, run.run_id))


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_folder(spark, "warehouse"))


def _recorded_api(spark: SparkSession, data_dir: str) -> api.Fetcher:
    return api.recorded(read_table(spark, data_dir, "api_responses"))


def land_raw_json(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land each run's successful final responses unmodified, and list them with their stored size and checksum."""
    warehouse = _warehouse(spark, root)
    if runs := _read_runs(spark, data_dir):
        ingestion.land_json(
            warehouse,
            ingestion.extract(warehouse, runs, _recorded_api(spark, data_dir)),
        )
    return warehouse.landed_payloads.read()


def adopt_new_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, str] = NEW_FIELDS,
    added_at: TimestampLike = "2026-03-18",
    root: str | None = None,
) -> DataFrame:
    """Return the raw table with its schema evolved to add ``fields`` at ``added_at``. They are null in earlier rows."""
    warehouse = _warehouse(spark, root)
    runs = _read_runs(spark, data_dir)
    fetch = _recorded_api(spark, data_dir)
    ingestion.ingest(
        warehouse, [run for run in runs if run.run_ts < as_utc(added_at)], fetch
    )
    warehouse.raw.add_columns(fields)
    ingestion.ingest(
        warehouse, [run for run in runs if run.run_ts >= as_utc(added_at)], fetch
    )
    return warehouse.raw.rows()


def daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Execute the daily job for every run, and report each outcome with the cumulative raw row count."""
    warehouse = _warehouse(spark, root)
    job = DailyJob(warehouse, _recorded_api(spark, data_dir))
    outcomes = [
        (run_number, run.run_id, job.run(run))
        for run_number, run in enumerate(_read_runs(spark, data_dir))
    ]
    cumulative_window = Window.orderBy("number")
    rows_loaded = coalesce("row_count", lit(0))
    successful_run_id = when(col("outcome") == SUCCESS, col("dag_run_id"))
    return (
        create_small_dataframe(
            spark, outcomes, "number int, dag_run_id string, outcome string"
        )
        .join(run_volumes(warehouse.raw.rows()), "dag_run_id", "left")
        .select(
            "dag_run_id",
            "outcome",
            rows_loaded.alias("rows_loaded"),
            F.sum(rows_loaded).over(cumulative_window).alias("raw_rows"),
            last(successful_run_id, ignorenulls=True)
            .over(cumulative_window)
            .alias("last_success_run_id"),
        )
    )


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    stop_points: Mapping[int, str] = RESTART_DRILL,
    root: str | None = None,
) -> DataFrame:
    """Return the published daily summary after a recovery drill that interrupts and restarts selected runs.

    ``stop_points`` maps a 1-based run number to the step to stop after. Each restart uses only persisted state.
    """
    warehouse = _warehouse(spark, root)
    fetch = _recorded_api(spark, data_dir)
    for run_number, run in enumerate(_read_runs(spark, data_dir), 1):
        if run_number in stop_points:
            DailyJob(Warehouse(spark, warehouse.root), fetch).run(
                run, stop_after=stop_points[run_number]
            )
        DailyJob(Warehouse(spark, warehouse.root), fetch).run(run)
    if warehouse.marts.published_at("daily_summary") is None:
        return forecasts.summarize_days(warehouse.staging.read().filter(lit(False)))
    return warehouse.marts.read("daily_summary")


def retry_failed_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load every run, retrying extraction for the failed locations only, and return one row per attempt."""
    warehouse, attempts = _warehouse(spark, root), []
    fetch = api.recorded_by_attempt(read_table(spark, data_dir, "api_responses"))
    outcome_by_status = {"extract_failed": "extract", "ok": "loaded"}
    job = DailyJob(warehouse, fetch)
    for run in _read_runs(spark, data_dir):
        for _ in range(1 + job.max_retries):
            if job.run(run, stop_after="load", retry=True) != "extract":
                break
        for attempt in job.tries(run):
            attempts.append(
                (
                    run.run_id,
                    attempt.try_no,
                    attempt.asked,
                    attempt.failed,
                    outcome_by_status.get(attempt.status, "transform"),
                )
            )
    attempts_df = create_small_dataframe(
        spark,
        attempts,
        "dag_run_id string, try_no int, asked bigint, failed bigint, outcome string",
    )
    rows_loaded = zeroifnull(when(col("outcome") == "loaded", col("row_count"))).alias(
        "rows_loaded"
    )
    return attempts_df.join(
        run_volumes(warehouse.raw.rows()), "dag_run_id", "left"
    ).select(*attempts_df.columns, rows_loaded)


def manual_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Execute the manual job for each manually triggered run, and report what it landed and loaded."""
    warehouse = _warehouse(spark, root)
    fetch = _recorded_api(spark, data_dir)
    output_dir = f"{warehouse.root}/outputs"
    return create_small_dataframe(
        spark,
        [
            (run.run_id, *run_manually(warehouse, run, fetch, output_dir))
            for run in _read_runs(spark, data_dir, "manual")
        ],
        "dag_run_id string, manual_id string, status string, landed_date date, payloads_landed bigint, "
        "source_file_name string, files_loaded bigint, rows_loaded bigint",
    ).drop("files_loaded")


def mixed_runs_load_once(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest manual and scheduled runs into one warehouse, rerun both loaders, and count files and rows per run.

    File names derive from the run timestamp, so only the first run with a given timestamp is ingested.
    """
    warehouse = _warehouse(spark, root)
    fetch = _recorded_api(spark, data_dir)
    output_dir = f"{warehouse.root}/outputs"
    manual_runs = _read_runs(spark, data_dir, "manual")
    load_stats = {}
    for run in _read_runs(spark, data_dir):
        if run.run_ts not in load_stats:
            if run in manual_runs:
                loader, loads = "lenient", [
                    run_manually(warehouse, run, fetch, output_dir)
                ]
            else:
                loader, loads = "strict", ingestion.ingest(warehouse, [run], fetch)
            file_count = sum(load.files_loaded for load in loads)
            row_count = sum(load.rows_loaded for load in loads)
            load_stats[run.run_ts] = (
                run.run_ts,
                run.run_id,
                loader,
                file_count,
                row_count,
            )

    load_dates(warehouse.landing.flat_files(), warehouse.raw, utc_now())
    load_folder(warehouse, output_dir, utc_now())
    schema = "source_file_ts timestamp_ntz, dag_run_id string, loader string, files_loaded bigint, rows_loaded bigint"
    return (
        create_small_dataframe(spark, load_stats.values(), schema)
        .join(
            warehouse.raw.rows().groupBy("source_file_ts").count(),
            "source_file_ts",
            "left",
        )
        .select(
            "dag_run_id",
            "loader",
            "files_loaded",
            "rows_loaded",
            zeroifnull("count").alias("final_rows"),
        )
    )


def _summarize_model(spark: SparkSession, model: Model) -> DataFrame:
    """Return a one-row summary of a model. Its view must already be registered in the session."""
    value = col(_SUM_COLUMNS.get(model.name, "main_temp")).cast("decimal(38,2)")
    return spark.table(model.view_name).agg(
        lit(model.name).alias("model"),
        lit(model.layer).alias("layer"),
        lit(model.materialization).alias("materialization"),
        count("*").alias("row_count"),
        count_distinct("city_id").alias("cities"),
        zeroifnull(F.sum(value)).alias("value_sum"),
    )


def build_models(
    spark: SparkSession,
    data_dir: str,
    now: TimestampLike = REPORT_TIME,
    root: str | None = None,
) -> DataFrame:
    """Publish every model to its layer, and return the row and city counts of each published model."""
    marts = _warehouse(spark, root).marts
    build_unchecked(read_raw(spark, data_dir), marts, now)
    return union_batches(
        _summarize_model(spark, model) for model in marts.expose()
    ).drop("value_sum")


def _replay_refreshes(
    data_dir: str, marts: Marts, refresh_times: Sequence[TimestampLike]
) -> Iterator[tuple[datetime, Statuses]]:
    """Run the refreshes chronologically, yielding each time and its statuses. Each refresh gates the latest scheduled
    run and reads the rows ingested as of that time, except that the final refresh reads all rows.
    """
    raw_df = read_raw(marts.spark, data_dir)
    scheduled_runs = _read_runs(marts.spark, data_dir, "scheduled")
    refresh_times = sorted(map(as_utc, refresh_times))
    for now in refresh_times:
        run_id = next(
            (run.run_id for run in reversed(scheduled_runs) if run.run_ts <= now), None
        )
        yield now, refresh(
            raw_df if now == refresh_times[-1] else ingested_by(raw_df, now),
            marts,
            run_id,
            now,
        )


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[TimestampLike] = REFRESH_TIMES,
    root: str | None = None,
) -> DataFrame:
    """Refresh the models at each time, and report every step's status and last publish time."""
    marts = _warehouse(spark, root).marts
    report_rows = []
    for now, statuses in _replay_refreshes(data_dir, marts, refresh_times):
        publish_times = {model.name: marts.published_at(model.name) for model in MODELS}
        report_rows += [
            (now, step, status, publish_times.get(step))
            for step, status in statuses.items()
        ]
    return create_small_dataframe(
        spark,
        report_rows,
        "as_of timestamp_ntz, step string, status string, published_as_of timestamp_ntz",
    )


def reopen_published_models(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[TimestampLike] = REFRESH_TIMES,
    root: str | None = None,
) -> DataFrame:
    """Summarize each model as read from storage by a new session after every refresh, including failed ones."""
    marts = _warehouse(spark, root).marts
    report_rows = []
    for now, _ in _replay_refreshes(data_dir, marts, refresh_times):
        reader = Marts(spark.newSession(), marts.root)
        summary_dfs = [
            _summarize_model(reader.spark, model) for model in reader.expose()
        ]
        metrics_by_model = (
            {row.model: row[3:] for row in union_batches(summary_dfs).collect()}
            if summary_dfs
            else {}
        )
        for model in MODELS:
            metrics = metrics_by_model.get(model.name, (0, 0, Decimal(0)))
            report_rows.append(
                (
                    now,
                    model.name,
                    model.layer,
                    reader.published_at(model.name),
                    *metrics,
                )
            )
    return create_small_dataframe(
        spark,
        report_rows,
        "as_of timestamp_ntz, model string, layer string, published_as_of timestamp_ntz, row_count bigint, "
        "cities bigint, value_sum decimal(38,2)",
    )
