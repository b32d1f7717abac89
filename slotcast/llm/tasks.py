"""Run vectorized code inside Spark tasks, on text chunks small enough to bound its memory usage."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
# Just under a power of two, since Arrow's buffers grow by doubling.
BATCH_BYTES = 4_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
ChunkFunction = Callable[[pa.RecordBatch], Columns]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    By default a batch holds 10,000 documents, and each running task keeps copies of it both off-heap and in its
    Python worker. Jobs call this at startup. The limit never splits a text or a group.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named lists or arrays. NumPy uint64 hashes are reinterpreted as int64 for Spark."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def cut(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes, dtype=np.int64) // limit, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from cut(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        )
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Allocators retain it, so reused workers would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_chunks(
    df: DataFrame, func: ChunkFunction, schema: str, limit: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk. It may return any number of rows."""
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_batch(func(c), pa_schema) for c in iter_chunks(batches, limit)
        ),
        schema,
    )


def map_batches_to_struct(func: ChunkFunction, schema: str, **inputs: Column) -> Column:
    """Compute a struct column by applying ``func`` to each chunk. One of the inputs must be named ``text``."""
    pa_schema = arrow_schema(schema)

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, structs)):
            yield to_batch(func(chunk), pa_schema).to_struct_array()

    return arrow_udf(compute, schema)(
        struct(*(value.alias(name) for name, value in inputs.items()))
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    pa_schema = arrow_schema(schema)
    return df.groupBy(keys).applyInArrow(
        lambda group: pa.table(to_batch(func(group), pa_schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but apply ``func`` to each cogroup whose key is present on both sides."""
    pa_schema = arrow_schema(schema)

    def compute(lhs, rhs):
        return (
            pa.table(to_batch(func(lhs, rhs), pa_schema))
            if lhs and rhs
            else pa_schema.empty_table()
        )

    # Assign new attribute IDs to avoid ambiguous columns when both sides derive from the same DataFrame.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compute, schema)


class _PickleByValue:
    """Wrapper that serializes a value and its class definition with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size once per executor. Python workers reuse their copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
