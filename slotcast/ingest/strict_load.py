"""Strict loader: loads each landed file into raw once, with per-file lineage. Each landing date loads atomically."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, inline, lit, when

from slotcast.functions import names
from slotcast.functions.times import TimestampLike, at
from slotcast.ingest.history import LOAD_FAILED, LOAD_SKIPPED, LOADED, unseen
from slotcast.ingest.raw_store import RawStore
from slotcast.operators.joins import broadcast_if_small
from slotcast.schema import FILE_IDENTITY
from slotcast.session import cached
from slotcast.sources.csv_files import parse_by_name

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Load summary for one landing date. The status is ``loaded``, ``aborted`` or ``nothing_new``."""

    landing_date: date
    status: str = "nothing_new"
    new_files: int = 0
    bad_files: int = 0
    files_loaded: int = 0
    rows_loaded: int = 0


def parse_landing_date(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ValueError for any other input."""
    day = date.fromisoformat(text)
    if day.isoformat() != text:
        raise ValueError(f"A landing date is written yyyy-MM-dd, not {text!r}")
    return day


def with_landing_date(files_df: DataFrame) -> DataFrame:
    """Add ``landing_date`` from each file's path and drop files that aren't in a date folder."""
    return files_df.withColumn("landing_date", names.landing_date(col("path"))).dropna(
        subset=["landing_date"]
    )


def load_date(
    files_df: DataFrame, store: RawStore, day: str, loaded_at: TimestampLike, **options
) -> LoadResult:
    """Load one landing date. ``options`` are forwarded to ``load_dates``."""
    landing_date = parse_landing_date(day)
    results = load_dates(
        files_df.filter(names.landing_date(col("path")) == day),
        store,
        loaded_at,
        **options,
    )
    return results[0] if results else LoadResult(landing_date)


def load_dates(
    files_df: DataFrame,
    store: RawStore,
    loaded_at: TimestampLike,
    run_id: str | Column | None = None,
    force: bool = False,
    keep_tokens_in: Collection[str] = (),
) -> list[LoadResult]:
    """Load new files for every landing date. An invalid file aborts its whole date without affecting other dates.

    New files are detected from listing metadata, so a rerun with nothing new reads no file content. ``force`` ignores
    the load history and appends already loaded rows again. ``run_id`` is recorded in the history and may be an
    expression over the ``FILE_IDENTITY`` columns.
    """
    files_df = with_landing_date(files_df)
    listing_df = files_df.select(*FILE_IDENTITY, "landing_date")
    new_files_df = listing_df if force else unseen(listing_df, store.history())
    flagged_df = listing_df.withColumn("new", lit(0)).unionByName(
        new_files_df.withColumn("new", lit(1))
    )
    new_file_counts = dict(
        flagged_df.groupBy("landing_date").agg(F.sum("new")).collect()
    )
    results = {day: LoadResult(day) for day in sorted(new_file_counts)}
    if not any(new_file_counts.values()):
        return list(results.values())

    if not force:
        new_file_keys_df = broadcast_if_small(
            new_files_df.select(*FILE_IDENTITY), sum(new_file_counts.values())
        )
        files_df = files_df.join(new_file_keys_df, list(FILE_IDENTITY), "left_semi")
    with cached(parse_by_name(files_df, keep_tokens_in, store.types())) as parsed_df:
        file_stats_df = parsed_df.groupBy(*FILE_IDENTITY, "landing_date").agg(
            F.sum(array_size("records")).alias("rows_parsed"),
            F.sum(array_size("problems")).alias("errors_seen"),
        )
        date_stats_df = file_stats_df.groupBy("landing_date").agg(
            count("*"), count_if(_has_errors()), F.sum("rows_parsed")
        )
        for day, file_count, bad_file_count, row_count in date_stats_df.collect():
            loaded_counts = (0, 0) if bad_file_count else (file_count, row_count)
            results[day] = LoadResult(
                day,
                "aborted" if bad_file_count else "loaded",
                file_count,
                bad_file_count,
                *loaded_counts,
            )
        aborted_dates = [
            day.isoformat() for day, result in results.items() if result.bad_files
        ]
        if aborted_dates:
            logger.warning(
                "Bad files keep these landing dates from loading: %s",
                ", ".join(aborted_dates),
            )
        is_accepted = ~col("landing_date").cast("string").isin(aborted_dates)
        history_df = _build_history_rows(
            file_stats_df, is_accepted, loaded_at, lit(run_id)
        )
        store.record_load(
            parsed_df.filter(is_accepted).select(inline("records")), history_df
        )
    return list(results.values())


def _has_errors() -> Column:
    return col("errors_seen") > 0


def _build_history_rows(
    file_stats_df: DataFrame,
    is_accepted: Column,
    loaded_at: TimestampLike,
    run_id: Column,
) -> DataFrame:
    return file_stats_df.select(
        *FILE_IDENTITY,
        at(loaded_at).alias("loaded_at"),
        run_id.cast("string").alias("dag_run_id"),
        when(is_accepted, LOADED)
        .when(_has_errors(), LOAD_FAILED)
        .otherwise(LOAD_SKIPPED)
        .alias("status"),
        "rows_parsed",
        when(is_accepted, col("rows_parsed")).otherwise(0).alias("rows_loaded"),
        "errors_seen",
    )
