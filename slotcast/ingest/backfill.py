"""Lenient loader for legacy and schema-drifted files: deduplicates by file name, repairs what it can and adds new lineage."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from slotcast.errors import DataError
from slotcast.functions import names
from slotcast.functions.times import TimestampLike, at
from slotcast.ingest.history import LOADED, get_raw_file_names
from slotcast.ingest.raw_store import RawStore
from slotcast.operators.conform import align_to_table, add_lineage_columns
from slotcast.operators.joins import broadcast_if_small
from slotcast.schema import FILE_IDENTITY
from slotcast.session import cached, materialize, create_small_dataframe
from slotcast.sources.csv_files import inspect_leniently, lenient_records
from slotcast.sources.csv_pieces import split_into_pieces
from slotcast.sources.filesystem import FileSystem
from slotcast.sources.landing import LandingZone, list_files

logger = logging.getLogger(__name__)


def filter_output_files(files: DataFrame) -> DataFrame:
    file_name = names.file_name(col("path"))
    return files.filter(file_name.startswith("output_") & file_name.endswith(".csv"))


def backfill(
    files: DataFrame,
    raw_store: RawStore,
    loaded_at: TimestampLike,
    run_id: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Load every ``output_*.csv`` file whose name raw lacks. A file that fails doesn't stop the others.

    Returns a row per file: its status (``loaded``, ``skipped`` or ``failed``), the reason for a failure, its rows,
    and the columns that were dropped or missing. Having no such file at all is an error.

    Copies of the loaded files in ``landing`` are recorded as loaded in the same step, so the strict loader leaves them
    alone. They are looked for under the run's date, the day before, and the date of the file's own folder.
    """
    output_files = filter_output_files(files)
    if output_files.isEmpty():
        raise FileNotFoundError("There is no output_*.csv file to load")
    return _load_files(
        output_files, raw_store, loaded_at, run_id, landing, skip_if_loaded=True
    )


def load_one_file(
    spark: SparkSession,
    path: str,
    raw_store: RawStore,
    loaded_at: TimestampLike,
    run_id: str | None = None,
    landing: LandingZone | None = None,
    skip_if_loaded: bool = True,
) -> Row:
    """Load a single file and return its load report row. Raise if the file is missing or fails to load."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    result = _load_files(
        list_files(spark, path), raw_store, loaded_at, run_id, landing, skip_if_loaded
    ).first()
    if result is None or result.status == "failed":
        raise DataError(
            f"{path} can't be loaded: {result.reason if result else 'no_header'}"
        )
    return result


def list_findings(report: DataFrame) -> DataFrame:
    """Return one row per failed file, with the reason as its ``finding``, and per dropped or missing column of a loaded file."""

    def build_finding(
        finding_type: Column, column_name: Column, count_col: str
    ) -> Column:
        return struct(
            finding_type.alias("finding"),
            column_name.alias("column_name"),
            col(count_col).alias("records"),
        )

    def build_column_findings(finding_type: str) -> Column:
        return transform(
            f"{finding_type}s",
            lambda name: build_finding(lit(finding_type), name, "rows_loaded"),
        )

    failure_findings = array(
        build_finding(col("reason"), lit(None).cast("string"), "overlong_records")
    )
    drift_findings = concat(
        build_column_findings("dropped_column"), build_column_findings("missing_column")
    )
    status = col("status")
    return report.select(
        "path",
        inline(
            when(status == "failed", failure_findings).when(
                status == "loaded", drift_findings
            )
        ),
    )


def _load_files(
    files: DataFrame,
    raw_store: RawStore,
    loaded_at: TimestampLike,
    run_id: str | None,
    landing: LandingZone | None,
    skip_if_loaded: bool,
) -> DataFrame:
    types = raw_store.flat_types()
    run_id = lit(run_id or None).cast("string")
    with cached(_build_file_listing(files, raw_store, skip_if_loaded)) as listing:
        candidates = listing.filter(
            col("source_file_ts").isNotNull() & col("in_raw").isNull()
        )
        candidate_count = candidates.count()
        chunks = split_into_pieces(
            _filter_by_paths(
                files.drop("etag", "modified_at"), candidates, candidate_count
            )
        )
        report = _build_load_report(listing, inspect_leniently(chunks, types))

    loaded_files = report.filter(col("rows_loaded") > 0)
    rows, dropped_columns = align_to_table(
        _with_lineage(
            _filter_by_paths(chunks, loaded_files, candidate_count),
            types,
            loaded_at,
            run_id,
        ),
        list(raw_store.types()),
    )
    if dropped_columns:
        logger.warning(
            "The raw table lacks these columns, which were dropped: %s", dropped_columns
        )
    raw_store.record_load(
        rows,
        (
            _build_landed_copy_history(loaded_files, landing, loaded_at, run_id)
            if landing
            else None
        ),
    )
    return report


def _build_file_listing(
    files: DataFrame, raw_store: RawStore, skip_if_loaded: bool
) -> DataFrame:
    """List each file's ``path``, ``file_name`` and ``source_file_ts``, with ``in_raw`` set if the name is already loaded."""
    existing_rows = (
        raw_store.rows()
        if skip_if_loaded
        else create_small_dataframe(raw_store.spark, [], "source_file_name string")
    )
    return (
        files.select("path")
        .distinct()
        .withColumn("file_name", names.file_name(col("path")))
        .withColumn("source_file_ts", names.parse_output_timestamp(col("file_name")))
        .join(
            get_raw_file_names(existing_rows).withColumn("in_raw", lit(True)),
            "file_name",
            "left",
        )
    )


def _filter_by_paths(
    files: DataFrame, selected_files: DataFrame, max_file_count: int
) -> DataFrame:
    return files.join(
        broadcast_if_small(selected_files.select("path"), max_file_count),
        "path",
        "left_semi",
    )


def _with_lineage(
    chunks: DataFrame,
    types: Mapping[str, str],
    loaded_at: TimestampLike,
    run_id: Column,
) -> DataFrame:
    file_name = names.file_name(col("path"))
    chunks_with_source = chunks.select(
        "content",
        file_name.alias("_name"),
        names.parse_output_timestamp(file_name).alias("_time"),
    )
    records = add_lineage_columns(
        lenient_records(chunks_with_source, types),
        col("_name"),
        col("_time"),
        run_id,
        at(loaded_at),
    )
    return records.drop("_name", "_time")


def _build_landed_copy_history(
    loaded_files: DataFrame,
    landing: LandingZone,
    loaded_at: TimestampLike,
    run_id: Column,
) -> DataFrame:
    run_date = col("source_file_ts").cast("date")
    candidate_dates = array_compact(
        array(run_date, date_sub(run_date, 1), names.landing_date(col("path")))
    )
    landing_dates = [
        day
        for (day,) in loaded_files.select(explode(candidate_dates)).distinct().collect()
    ]
    file_name = names.file_name(col("path")).alias("file_name")
    copies = (
        landing.flat_files(landing_dates)
        .select(*FILE_IDENTITY, file_name)
        .join(loaded_files.select(file_name, "rows_loaded"), "file_name")
    )
    return copies.select(
        *FILE_IDENTITY,
        at(loaded_at).alias("loaded_at"),
        run_id.alias("dag_run_id"),
        lit(LOADED).alias("status"),
        col("rows_loaded").alias("rows_parsed"),
        "rows_loaded",
        lit(0).cast("bigint").alias("errors_seen"),
    )


def _build_load_report(listing: DataFrame, inspection_results: DataFrame) -> DataFrame:
    """Build the per-file load report. For duplicate names, the first valid, non-empty file by path loads; later ones are skipped."""
    files = materialize(
        listing.join(inspection_results, "path", "left"), "backfill-files"
    )
    loadable_files = files.filter(col("error").isNull() & (col("records") > 0))
    first_paths = loadable_files.groupBy("file_name").agg(
        F.min("path").alias("first_path")
    )
    status = (
        when(col("source_file_ts").isNull(), "failed")
        .when(col("in_raw") | (col("first_path") < col("path")), "skipped")
        .when(col("error").isNotNull(), "failed")
        .otherwise("loaded")
    )
    return files.join(first_paths, "file_name", "left").select(
        "path",
        "source_file_ts",
        status.alias("status"),
        when(status == "loaded", col("records")).otherwise(0).alias("rows_loaded"),
        when(status == "failed", coalesce("error", lit("bad_name"))).alias("reason"),
        "overlong_records",
        "dropped_columns",
        "missing_columns",
    )
