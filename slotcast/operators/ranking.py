"""Skew-tolerant top-N selection and row numbering per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from slotcast.operators import grouping
from slotcast.operators.joins import broadcast_if_small, null_safe_join
from slotcast.session import materialize

MAX_ROWS_PER_WINDOW = 100_000


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    Spark optimizes this filter into a window group limit that is applied before the shuffle, so even a heavily
    skewed key shuffles at most ``n`` rows per task.
    """
    ranked_df = rows.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(position_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key with all of its columns. Null keys are grouped together."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def first_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Apply ``first_per_key`` with a bounded sort per task, regardless of the stored table's size or layout."""
    return grouping.reduce_per_key(
        rows, keys, lambda df, group_keys: first_per_key(df, group_keys, order)
    )


def first_per_large_key(
    rows: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key for large keys, where map-side deduplication avoids most of the shuffle.

    Falls back to ``first_in_bounded_tasks`` if an input partition is too large to sort, which can happen because
    Spark can't split a Parquet row group.
    """
    partition_sizes = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    (max_partition_rows,) = partition_sizes.agg(zeroifnull(F.max("count"))).first()
    deduplicate = (
        first_per_key
        if max_partition_rows <= grouping.MAX_ROWS_PER_TASK
        else first_in_bounded_tasks
    )
    return deduplicate(rows, keys, order)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    previous: Column | None = None,
    max_window_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add the row number (``position``), ``group_size`` and optional lagged value (``previous``) within each key.

    A single window would sort all rows of a key in one task, so skewed keys with more than ``max_window_rows``
    rows are detected first and range-partitioned across tasks.
    """
    rows = rows.withColumn("_value", lit(False) if previous is None else previous)
    skewed_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_window_rows)
    )
    num_skewed_keys, num_skewed_rows = skewed_keys.agg(
        count("*"), F.sum("_rows")
    ).first()
    if num_skewed_keys:
        skewed_keys = broadcast_if_small(
            materialize(skewed_keys.select(*keys), "large-keys"), num_skewed_keys
        )
        regular_df = _number_in_windows(
            null_safe_join(rows, skewed_keys, keys, "left_anti"), keys, order
        )
        num_ranges = min(
            num_skewed_rows // max_window_rows + 1,
            4 * rows.sparkSession.sparkContext.defaultParallelism,
        )
        skewed_df = _number_in_ranges(
            null_safe_join(rows, skewed_keys, keys, "left_semi"),
            keys,
            order,
            num_ranges,
        )
        numbered_df = regular_df.unionByName(skewed_df)
    else:
        numbered_df = _number_in_windows(rows, keys, order)
    return numbered_df.drop("_value", *(["previous"] if previous is None else []))


def _number_in_windows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": row_number().over(ordered_window).cast("bigint"),
            "group_size": count("*").over(unbounded_window),
            "previous": lag("_value").over(ordered_window),
        }
    )


def _number_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], num_ranges: int
) -> DataFrame:
    """Number rows within range partitions, then offset them by the key's row count in preceding partitions."""
    # The serial number breaks ties so that equal rows can span partitions, and the sort keeps it deterministic on
    # task retries. Range bounds are sampled, so materialize the assignment before two branches read it.
    partitioned_df = materialize(
        rows.sortWithinPartitions(*keys, *order)
        .withColumn("_serial", monotonically_increasing_id())
        .repartitionByRange(num_ranges, *keys, *order, "_serial")
        .select(*rows.columns, spark_partition_id().alias("_range")),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    numbered_df = _number_in_windows(partitioned_df, range_keys, order)
    range_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = numbered_df.filter(col("position") == col("group_size")).select(
        *range_keys,
        (F.sum("group_size").over(range_window) - col("group_size")).alias("_offset"),
        F.sum("group_size").over(Window.partitionBy(*keys)).alias("_total"),
        lag("_value").over(range_window).alias("_before"),
    )
    return null_safe_join(numbered_df, offsets, range_keys).select(
        *rows.columns,
        (col("position") + col("_offset")).alias("position"),
        col("_total").alias("group_size"),
        when(col("position") == 1, col("_before"))
        .otherwise(col("previous"))
        .alias("previous"),
    )
