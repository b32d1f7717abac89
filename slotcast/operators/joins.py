"""Join helpers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from slotcast.session import materialize

# Assumes narrow rows (keys or file names) of at most a few hundred bytes each.
MAX_BROADCAST_ROWS = 500_000
MAX_ROWS_PER_KEY = 100_000


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Perform a skew-tolerant ``null_safe_join`` against a materialized lookup table with one narrow row per key.

    If the lookup table is too large to broadcast, rows are counted per key and keys exceeding ``max_rows`` are salted.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hot_keys = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / max_rows).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    hot_keys, num_salts = broadcast_if_small(
        materialize(hot_keys, "large-keys")
    ), coalesce("_parts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(input_df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salted_df = add_salt(df, pmod(monotonically_increasing_id(), num_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
