"""Ingestion steps from the API to the raw table: extract, land JSON, transform, land CSV, load.

Each step is idempotent, batches any number of runs into the same Spark jobs, and reads only the persisted output of
earlier steps.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    struct,
)

from slotcast.functions import names
from slotcast.functions.evaluation import evaluate_fields_once
from slotcast.functions.times import at, utc_now
from slotcast.ingest import answers, payloads
from slotcast.ingest.history import summarize_loads
from slotcast.ingest.strict_load import LoadResult, load_dates
from slotcast.operators.conform import add_lineage_columns
from slotcast.plans.warehouse import Run, Warehouse
from slotcast.session import run_concurrently, create_small_dataframe
from slotcast.sources.api import Fetcher
from slotcast.sources.landing import batch_from_etag

logger = logging.getLogger(__name__)


class ExtractSummary(NamedTuple):
    """A run's response counts after an extract attempt, as computed by ``answers.summarize_runs``."""

    try_no: int
    answers: int = 0
    asked: int = 0
    failed: int = 0
    malformed: int = 0
    superseded: int = 0

    @property
    def status(self) -> str:
        """Return the run's status. A single failed location or malformed payload fails the whole run."""
        if self.failed:
            return "extract_failed"
        if self.malformed:
            return "transform_failed"
        return "ok" if self.answers else "empty"


def extract(
    warehouse: Warehouse, runs: Sequence[Run], fetch: Fetcher, try_no: int = 1
) -> dict[Run, ExtractSummary]:
    """Fetch and store the responses for one extract attempt, and return a summary per run."""
    responses = answers.fetch_attempt_if_missing(
        warehouse.answers, fetch, _run_ids(runs), try_no
    )
    counts_by_run = {
        run_id: counts
        for run_id, *counts in answers.summarize_runs(responses, try_no).collect()
    }
    extracts = {
        run: ExtractSummary(try_no, *counts_by_run.get(run.run_id, ())) for run in runs
    }
    for run, summary in extracts.items():
        if summary.status != "ok":
            logger.warning("The run %s is %s: %s", run.run_id, summary.status, summary)
    return extracts


def land_json(warehouse: Warehouse, extracts: Mapping[Run, ExtractSummary]) -> None:
    """Land each successful final response as is, regardless of schema, and store a manifest of the landed payloads."""
    warehouse.landing.land_payloads(
        _final_answers(warehouse, extracts).filter(col("outcome") == answers.OK)
    )
    landed_df = warehouse.landing.payloads(
        (run.landing_date, run.batch) for run in extracts
    )
    size = octet_length("body").cast("bigint")
    digest = sha2("body", 256)
    manifest = landed_df.withColumns({"body_bytes": size, "body_sha256": digest})
    warehouse.landed_payloads.append_each(
        manifest.drop("body"), _run_ids(extracts), col("dag_run_id")
    )


def transform(
    warehouse: Warehouse, extracts: Mapping[Run, ExtractSummary]
) -> DataFrame:
    """Flatten the runs' payloads into rows with lineage columns and the target ``landing_date`` and ``batch``."""
    responses = _final_answers(warehouse, extracts).withColumn(
        "source_file_name", names.build_output_name(col("run_ts"))
    )
    passthrough_cols = [
        "dag_run_id",
        "run_ts",
        "source_file_name",
        "landing_date",
        "batch",
    ]
    flattened_df = payloads.flatten(
        responses, passthrough_cols, warehouse.raw.flat_types()
    )
    return add_lineage_columns(
        flattened_df, col("source_file_name"), col("run_ts"), col("dag_run_id")
    )


def land_csv(warehouse: Warehouse, df: DataFrame) -> None:
    """Write the rows from ``transform`` to their runs' CSV output files in the landing zone."""
    target_cols = col("landing_date"), col("source_file_name"), col("batch")
    warehouse.landing.land_rows(df, *target_cols, warehouse.raw.flat_types())


def report_drift(warehouse: Warehouse, extracts: Mapping[Run, ExtractSummary]) -> None:
    """Record schema drift: payload fields that are unexpected or missing relative to the current flat schema."""
    drift = payloads.field_drift(
        _final_answers(warehouse, extracts), "dag_run_id", warehouse.raw.flat_types()
    )
    warehouse.field_drift.append_each(drift, _run_ids(extracts), col("dag_run_id"))


def land(warehouse: Warehouse, extracts: Mapping[Run, ExtractSummary]) -> None:
    """Land JSON for non-empty runs with no failed locations, then CSV for those with no malformed payloads."""
    if complete_extracts := {
        run: summary
        for run, summary in extracts.items()
        if summary.answers and not summary.failed
    }:
        land_json(warehouse, complete_extracts)
    if valid_extracts := {
        run: summary
        for run, summary in complete_extracts.items()
        if not summary.malformed
    }:
        run_concurrently(
            warehouse.spark,
            lambda: land_csv(warehouse, transform(warehouse, valid_extracts)),
            lambda: report_drift(warehouse, valid_extracts),
        )


def load(warehouse: Warehouse, runs: Sequence[Run]) -> list[LoadResult]:
    """Load new files from the runs' date folders in strict mode, attributing other writers' files to the last run."""
    run_id_by_batch = map_from_arrays(
        lit([run.batch for run in runs]), lit(_run_ids(runs))
    )
    run_id = coalesce(
        run_id_by_batch[batch_from_etag(col("etag"))], lit(runs[-1].run_id)
    )
    return load_dates(
        warehouse.landing.flat_files(run.landing_date for run in runs),
        warehouse.raw,
        utc_now(),
        run_id,
    )


def ingest(
    warehouse: Warehouse, runs: Sequence[Run], fetch: Fetcher
) -> list[LoadResult]:
    """Ingest runs from the API into the raw table and return the load result for each landing date."""
    extracts = extract(warehouse, runs, fetch)
    land(warehouse, extracts)
    valid_runs = [run for run in runs if extracts[run].status == "ok"]
    return load(warehouse, valid_runs) if valid_runs else []


def count_loads_per_run(warehouse: Warehouse, runs: Sequence[Run]) -> DataFrame:
    """Return each run's file and row counts from the load history."""
    run_ids_df = create_small_dataframe(
        warehouse.spark, [(run.run_id,) for run in runs], "dag_run_id string"
    )
    return summarize_loads(
        warehouse.raw.history().filter(col("dag_run_id").isin(_run_ids(runs))),
        run_ids_df,
    )


def _run_ids(runs: Collection[Run]) -> list[str]:
    return [run.run_id for run in runs]


def _final_answers(
    warehouse: Warehouse, extracts: Mapping[Run, ExtractSummary]
) -> DataFrame:
    """Return the runs' latest responses, each with its run's ``run_ts``, ``landing_date`` and ``batch``."""

    def build_run_metadata(run: Run) -> Column:
        day = lit(run.landing_date.isoformat()).cast("date")
        return struct(
            at(run.run_ts).alias("run_ts"),
            day.alias("landing_date"),
            lit(run.batch).alias("batch"),
        )

    responses = answers.read_stored_responses(
        warehouse.answers,
        _run_ids(extracts),
        max(summary.try_no for summary in extracts.values()),
    )
    latest_responses = answers.get_latest_responses(
        responses, sum(summary.superseded for summary in extracts.values())
    )
    metadata_by_run = map_from_arrays(
        lit(_run_ids(extracts)), array(*map(build_run_metadata, extracts))
    )
    return latest_responses.select(
        "*", evaluate_fields_once(metadata_by_run[col("dag_run_id")])
    )
