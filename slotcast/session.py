"""Spark session setup, shared scratch storage and execution helpers."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.sources.filesystem import FileSystem

# The jobs run many short, wide queries. A larger codegen cache, shared across sessions and streams, and disabling
# Python call site capture for each column cut much of their planning time. These settings don't affect results.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_SPLIT_BYTES = 16 << 20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_OPEN_FILES = 8
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()


def build_session(
    app_name: str = "slotcast", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a session tuned for this package's jobs. They also work with any other session."""
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def limit_split_size(spark: SparkSession) -> None:
    """Cap the session's input split size at ``MAX_SPLIT_BYTES``, preserving any lower limit.

    A raw row is about 25 times larger in memory than in Parquet, and a task sorts or groups its entire input before
    a shuffle, so Spark's default 128 MB split would expand to gigabytes. This is only configurable per session.
    """
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(SPLIT_SETTING).lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > MAX_SPLIT_BYTES:
        spark.conf.set(SPLIT_SETTING, str(MAX_SPLIT_BYTES))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path that every executor can reach, under ``spark.checkpoint.dir``.

    All scratch paths of an application lie in one folder that it creates, and that goes when it ends.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_lock:
        if key not in _scratch_roots:
            root = f"{(checkpoint_dir or _local_scratch(spark)).rstrip('/')}/slotcast-{uuid.uuid4().hex}"
            FileSystem(spark, root).make_temporary_folder(root)
            _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{purpose}-{uuid.uuid4().hex[:12]}"


def _local_scratch(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def write_partitioned_parquet(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write Parquet partitioned by low-cardinality columns, with row groups no larger than an input split.

    Each task uses up to ``MAX_OPEN_FILES`` concurrent writers to avoid sorting all its rows by partition. This is
    only configurable per session, so the previous value is restored afterwards.
    """
    conf = rows.sparkSession.conf
    previous_limit = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        rows.write.option("parquet.block.size", MAX_SPLIT_BYTES).parquet(
            path, partitionBy=list(by)
        )
    finally:
        conf.set(OPEN_FILES_SETTING, previous_limit)


def materialize(rows: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage, optionally partitioned, and read it back.

    This truncates the lineage, and the result survives executor loss.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    if by:
        write_partitioned_parquet(rows, path, by)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the context exits."""
    parent = scratch_folder(rows.sparkSession, purpose)
    with FileSystem(rows.sparkSession, parent).work_folder(parent) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or job results via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
