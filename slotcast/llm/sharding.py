"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count. When shards are added, a row either stays in its current
shard or moves to a new one, and only as many rows move as are needed to balance the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from pyspark.sql.types import StructType

from slotcast.llm.documents import unique_column_name
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key, in about ln(num_shards) vectorized iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        keys = keys * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        keys = keys[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def compute_shard_id(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Equal keys share a shard, as do all null keys."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return arrow_udf(assign_shards, "int")(xxhash64(key))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet under ``path/shard=<n>`` and read it back with ``read_shards``. ``path`` must not already exist.

    Multiple tasks write each shard, so neither a low shard count nor a hot key causes a straggler task.
    """
    sharded = df.withColumn("shard", compute_shard_id(key, num_shards))
    sorted_df = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", xxhash64(key)
    )
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return read_shards(df.sparkSession, path, sharded.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read rows with their ``shard`` and ``slot``, the zero-based position within the shard in file name order.

    Duplicate rows get distinct slots. ``schema`` is required to read shards written from an empty table.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = df.metadataColumn("_metadata")
    location_col = unique_column_name(df, "place")
    rows = df.withColumn(
        location_col,
        struct(metadata["file_path"].alias("file"), metadata["row_index"].alias("row")),
    )
    file_counts = rows.groupBy(
        "shard", rows[location_col]["file"].alias("_file")
    ).count()
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("_file")
    ) - col("count")
    file_offsets = materialize(
        file_counts.select("_file", start_offset.alias("_start")), "slots"
    )
    joined = rows.join(
        broadcast_if_small(file_offsets),
        rows[location_col]["file"] == file_offsets["_file"],
    )
    slot = file_offsets["_start"] + rows[location_col]["row"]
    return joined.withColumn("slot", slot).drop(
        file_offsets["_file"], file_offsets["_start"], location_col
    )


def find_rows_to_reshard(
    sharded: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes when resharding to ``num_shards``, with their ``new_shard``."""
    return sharded.withColumn("new_shard", compute_shard_id(key, num_shards)).filter(
        col("new_shard") != col("shard")
    )
