"""Skewed joins, where one key (e.g. a bucket, host or duplicate group) may hold a large share of all rows.

Adaptive query execution (AQE) can't split such a key when the other side comes directly from an aggregation on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from slotcast.llm.documents import unique_column_name

ROWS_PER_PART = 5_000

# Expected number of sampled rows per full salt bucket when estimating key sizes.
_HOT_KEY_SAMPLE_HITS = 50
# Caps both the number of salted keys and the buckets per key. A key or bucket left oversized by this cap
# holds at most about 1 / _MAX_SALT_BUCKETS of all rows.
_MAX_SALT_BUCKETS = 4096


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted. Matches ``skewed_df.join(lookup_df, join_keys, how)`` for inner/left/semi/anti joins.

    Rows with a hot key are distributed across salt buckets. That key's rows in ``lookup_df`` are replicated to each
    bucket, so they should be few. The salt is derived from the row's values, so it is deterministic across task
    retries and identical rows share a bucket. Join keys must have the same types on both sides.
    """
    key_hash = xxhash64(*join_keys)
    hot_key_buckets = _estimate_salt_buckets(skewed_df, key_hash)
    if not hot_key_buckets:
        return skewed_df.join(lookup_df, list(join_keys), how)
    bucket_map = map_from_arrays(
        lit(list(hot_key_buckets)).cast("array<long>"),
        lit(list(hot_key_buckets.values())),
    )
    num_buckets = (
        when(key_hash.isin(*hot_key_buckets), bucket_map[key_hash])
        .otherwise(1)
        .cast("long")
    )
    salt_col = unique_column_name(skewed_df, "part", lookup_df)
    salted_df = skewed_df.withColumn(salt_col, pmod(_row_hash(skewed_df), num_buckets))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def _estimate_salt_buckets(df: DataFrame, key: Column) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key. Estimates affect task sizes, never the join result."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / ROWS_PER_PART)
    num_buckets = least(
        ceil(count("*") / (fraction * ROWS_PER_PART)), lit(_MAX_SALT_BUCKETS)
    )
    buckets_df = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(num_buckets.alias("parts"))
    )
    return dict(
        buckets_df.filter(col("parts") > 1)
        .orderBy(desc("parts"))
        .take(_MAX_SALT_BUCKETS)
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark can't hash."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(col(f"`{name.replace('`', '``')}`") for name in hashable_cols))
