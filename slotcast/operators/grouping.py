"""Grouping for wide rows with high-cardinality keys, where map-side aggregation barely reduces the shuffle."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 1 << 20

_SAMPLES_PER_TASK = 100

# Spark's bypass merge threshold: shuffle writes are streamed up to this many partitions and buffered in memory above it.
_MAX_STREAMED_PARTITIONS = 200

Keys = Sequence[str | Column]


def aggregate_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``aggregate_fn(df)`` with one shuffle. All its groupings must include ``keys``, and no key may be a float.

    Rows are range-partitioned by key, with about ``task_rows`` per task. This co-locates similar rows, which improves
    shuffle and file compression. Hot keys that exceed ``task_rows`` use Spark's default partial aggregation instead,
    which spreads them across tasks. Sizes are estimated from a sample that only affects partitioning, not the result.
    """
    key_hash = xxhash64(*keys)
    fraction = min(_SAMPLES_PER_TASK / task_rows, 1.0)
    sample_counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    estimated_rows = col("count") / fraction
    hot_keys_expr = collect_list(when(estimated_rows > task_rows, col("key")))
    total_rows, hot_keys = sample_counts.agg(
        zeroifnull(F.sum(estimated_rows)), hot_keys_expr
    ).first()
    num_partitions = max(
        math.ceil(total_rows / task_rows),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed_df = aggregate_fn(
        df.filter(~key_hash.isin(hot_keys)).repartitionByRange(num_partitions, *keys)
    )
    return (
        non_skewed_df.unionByName(aggregate_fn(df.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else non_skewed_df
    )


def task_count(row_count: float, cores: int) -> int:
    """Return the number of tasks. Tasks grow to ``MAX_ROWS_PER_TASK`` before the count exceeds the bypass threshold."""
    preferred = min(
        max(math.ceil(row_count / ROWS_PER_TASK), cores), _MAX_STREAMED_PARTITIONS
    )
    return max(preferred, math.ceil(row_count / MAX_ROWS_PER_TASK))


def reduce_per_key(
    df: DataFrame, keys: Keys, reduce_fn: Callable[[DataFrame, Keys], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn(df, keys)`` with task sizes bounded independently of table and row group size.

    ``reduce_fn`` must return one row per key, preserve its input columns, and give the same result on partially
    reduced input. No key may be a float.

    Input too large for one task is repartitioned before sorting. Partitioning by the key prefix (the first key column)
    co-locates similar rows for better compression. Hot prefixes are partitioned by the full key, and hot keys are salted
    and reduced in two stages. Sizes are estimated from a sample that only affects partitioning, not the result.
    """
    prefix_hash = xxhash64(keys[0])
    key_hash = xxhash64(*keys)
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_df = df.select(prefix_hash.alias("family"), key_hash.alias("key")).sample(
        fraction, seed=0
    )
    group_sizes = sample_df.rollup("family", "key").agg(
        (count("*") / fraction).alias("size")
    )
    large_groups = group_sizes.filter(col("size") > ROWS_PER_TASK).collect()
    if not large_groups:
        return reduce_fn(df, keys)
    num_partitions = task_count(
        max(group.size for group in large_groups),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_prefixes = sorted({group.family for group in large_groups} - {None})
    hot_keys = sorted({group.key for group in large_groups} - {None})

    def reduce_by_bucket(subset_df: DataFrame, bucket: Column) -> DataFrame:
        partitioned_df = subset_df.withColumn("_bundle", bucket).repartition(
            num_partitions, "_bundle"
        )
        return reduce_fn(partitioned_df, [*keys, "_bundle"]).drop("_bundle")

    non_skewed_df = reduce_by_bucket(
        df.filter(~key_hash.isin(hot_keys)),
        when(prefix_hash.isin(hot_prefixes), key_hash).otherwise(prefix_hash),
    )
    if not hot_keys:
        return non_skewed_df
    salt = floor(monotonically_increasing_id() / math.ceil(ROWS_PER_TASK / 10))
    return non_skewed_df.unionByName(
        reduce_fn(reduce_by_bucket(df.filter(key_hash.isin(hot_keys)), salt), keys)
    )
