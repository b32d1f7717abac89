"""The manually triggered job: extract, land, write a CSV to a working folder, and load that folder in lenient mode."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from slotcast.functions.times import TimestampLike, utc_now
from slotcast.ingest.backfill import backfill, list_findings, filter_output_files
from slotcast.plans import ingestion
from slotcast.plans.warehouse import Run, Warehouse
from slotcast.reporting import store_report
from slotcast.session import cached
from slotcast.sources.api import Fetcher
from slotcast.sources.landing import list_files, write_csv


class ManualResult(NamedTuple):
    """The result of a manual run. ``status`` is ``loaded``, ``empty``, ``extract_failed`` or ``transform_failed``."""

    manual_id: str
    status: str
    landed_date: date | None = None
    payloads_landed: int = 0
    source_file_name: str | None = None
    files_loaded: int = 0
    rows_loaded: int = 0

    @property
    def failed(self) -> bool:
        return self.status.endswith("_failed")


def manual_id(run_ts: datetime) -> str:
    return f"manual_{(run_ts - datetime(1970, 1, 1)) // timedelta(seconds=1)}"


def run_manually(
    warehouse: Warehouse,
    run: Run,
    fetch: Fetcher,
    folder: str,
    loaded_at: TimestampLike | None = None,
) -> ManualResult:
    """Execute a manual run, using the date of ``run_ts`` as the landing date. Quality gates and models are skipped.

    Every output file in ``folder`` not yet in the raw table is loaded too, which backfills files from earlier attempts.
    """
    run = replace(run, landing_date=run.run_ts.date())
    run_id = manual_id(run.run_ts)
    extracts = ingestion.extract(warehouse, [run], fetch)
    summary = extracts[run]
    if summary.status in ("extract_failed", "empty"):
        return ManualResult(run_id, summary.status)

    ingestion.land_json(warehouse, extracts)
    if summary.status == "transform_failed":
        return ManualResult(run_id, summary.status, run.landing_date, summary.answers)

    with cached(
        ingestion.transform(warehouse, extracts).withColumn("dag_run_id", lit(run_id))
    ) as df:
        write_csv(
            df,
            folder,
            col("source_file_name"),
            col("batch"),
            warehouse.raw.flat_types(),
        )
        ingestion.land_csv(warehouse, df)

    file_name = f"output_{run.run_ts:%Y%m%d_%H%M%S_%f}.csv"
    load_counts = load_folder(warehouse, folder, loaded_at or utc_now(), run_id)
    return ManualResult(
        run_id, "loaded", run.landing_date, summary.answers, file_name, *load_counts
    )


def load_folder(
    warehouse: Warehouse,
    folder: str,
    loaded_at: TimestampLike,
    run_id: str | None = None,
) -> tuple[int, int]:
    """Load a folder's output files in lenient mode and return the counts of files that added rows and of rows loaded.

    Their landing zone copies are also treated as loaded, and the findings are stored with the warehouse's reports.
    """
    files = filter_output_files(list_files(warehouse.spark, folder))
    if files.isEmpty():
        return 0, 0
    report = backfill(files, warehouse.raw, loaded_at, run_id, warehouse.landing)
    store_report(list_findings(report), "backfill_findings", warehouse.report_dir)
    return tuple(
        report.agg(count_if(col("rows_loaded") > 0), F.sum("rows_loaded")).first()
    )
