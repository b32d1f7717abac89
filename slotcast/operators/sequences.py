"""Gaps, streaks and rolling windows in time series.

Partitioning a window by series alone would put an entire long series in one task. These operators partition each
series by week, process the weeks independently, and reconcile only the week boundaries in a second pass. A series
has at most one row per whole second, which bounds the partition size in both passes.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from slotcast.functions.times import DAY_SECONDS, floor_div, seconds_between, to_epoch

WEEK_SECONDS = 7 * DAY_SECONDS

Aggregate = Callable[[str], Column]


def find_gaps(
    df: DataFrame, keys: Sequence[str], ts_col: str, step_seconds: int
) -> DataFrame:
    """Return ``last_before`` and ``first_after`` for a key's consecutive distinct timestamps more than a step apart."""
    week_window = Window.partitionBy(*keys, "_week").orderBy(ts_col)
    adjacent_df = df.withColumn(
        "_week", floor_div(to_epoch(col(ts_col)), WEEK_SECONDS)
    ).select(
        *keys,
        ts_col,
        lag(ts_col).over(week_window).alias("_before"),
        lead(ts_col).over(week_window).alias("_after")
    )
    is_boundary = col("_before").isNull() | col("_after").isNull()
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col(ts_col))
    ).orderBy(ts_col)
    return (
        adjacent_df.filter(
            is_boundary | (seconds_between(col("_before"), col(ts_col)) > step_seconds)
        )
        .select(
            *keys,
            coalesce("_before", lag(ts_col).over(boundary_window)).alias("last_before"),
            col(ts_col).alias("first_after")
        )
        .filter(seconds_between(col("last_before"), col("first_after")) > step_seconds)
    )


def label_weekly_streaks(
    df: DataFrame, keys: Sequence[str], ts_col: str, step_seconds: int
) -> DataFrame:
    """Add ``week`` and ``streak_start``, the first timestamp of the row's streak of consecutive steps in that week."""
    week_window = Window.partitionBy(*keys, "week").orderBy(ts_col)
    is_consecutive = seconds_between(
        lag(ts_col).over(week_window), col(ts_col)
    ).eqNullSafe(step_seconds)
    return (
        df.withColumn("week", floor_div(to_epoch(col(ts_col)), WEEK_SECONDS))
        .withColumn("streak_start", when(~is_consecutive, col(ts_col)))
        .withColumn("streak_start", F.max("streak_start").over(week_window))
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    step_seconds: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Return one row per streak of consecutive rows exactly one step apart (gaps and islands).

    Each streak has ``first_time``, ``last_time``, ``length`` and one column per measure. ``measures`` maps a column
    name to an aggregate that can be reapplied to its own partial results, such as ``sum`` or ``max``.
    """
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    week_window = Window.partitionBy(*keys, "week").orderBy("first_time")
    is_boundary = (
        lag("first_time").over(week_window).isNull()
        | lead("first_time").over(week_window).isNull()
    )
    weekly_streaks = (
        label_weekly_streaks(df, keys, ts_col, step_seconds)
        .groupBy(*keys, "week", col("streak_start").alias("first_time"))
        .agg(F.max(ts_col).alias("last_time"), count("*").alias("length"), *agg_exprs)
        .withColumn("_inner", when(~is_boundary, col("first_time")))
    )
    boundary_window = Window.partitionBy(*keys, "_inner").orderBy("first_time")
    is_consecutive = seconds_between(
        lag("last_time").over(boundary_window), col("first_time")
    ).eqNullSafe(step_seconds)
    continues_streak = is_consecutive & (
        lag("week").over(boundary_window) != col("week")
    )
    return (
        weekly_streaks.withColumn("_start", when(~continues_streak, col("first_time")))
        .withColumn("_start", F.max("_start").over(boundary_window))
        .groupBy(*keys, "_inner", col("_start").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("length").alias("length"),
            *agg_exprs
        )
        .drop("_inner")
    )


def with_rolling(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    span_seconds: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add columns over a rolling window per key, covering the current row and rows less than ``span_seconds`` older.

    Rows near the end of a time block are replicated into the next block so that no window is truncated.
    """
    block_seconds = max(WEEK_SECONDS, span_seconds)
    source_block = floor_div(col("_second"), block_seconds)
    last_block = floor_div(col("_second") + (span_seconds - 1), block_seconds)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_second")
        .rangeBetween(1 - span_seconds, 0)
    )
    return (
        df.withColumn("_second", to_epoch(col(ts_col)))
        .withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(build_columns(window))
        .filter(col("_block") == source_block)
        .drop("_second", "_block")
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's periods (``start``, ``end``, ``rows``) that overlap or are at most ``max_gap`` apart.

    Periods that start in the same gap-sized time block always merge, so they are pre-aggregated before the shuffle.
    The window then holds at most one row per block, regardless of the number of input events.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rows").alias("rows"),
    ]
    block = floor_div(to_epoch(col("start")), max(int(max_gap.total_seconds()) - 1, 1))
    blocks = periods.groupBy(*keys, block).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn("_starts", col("start") - max_previous_end > lit(max_gap))
        .withColumn("_period", count_if("_starts").over(window))
        .groupBy(*keys, "_period")
        .agg(*agg_exprs)
        .drop("_period")
    )
