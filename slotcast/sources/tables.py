"""Two Parquet table layouts with atomic commits. Each table folder supports one writer at a time.

Spark's overwrite mode deletes before it writes, and its append mode exposes files one by one. These tables always
write to a new folder and commit with a single rename. Committed files are never moved or deleted, so a query that is
running, or recovering from a lost executor, can still read its input.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_position, lit, when, year

from slotcast.sources.filesystem import FileSystem

DEFAULT_DAY_PARTITION = "none"


def day_partition_name(timestamp: Column) -> Column:
    """Return a timestamp's day partition name. Nulls and out-of-range years share one to limit the partition count."""
    return when(
        year(timestamp).between(1970, 2099), timestamp.cast("date").cast("string")
    ).otherwise(DEFAULT_DAY_PARTITION)


def _read_folders(reader: DataFrameReader, folders: Collection[str]) -> DataFrame:
    df = reader.parquet(*sorted(folders))
    return df if folders else df.filter(lit(False))


class BatchTable:
    """An append-only table, stored as a plain Parquet dataset with one ``batch=<id>`` folder per append.

    Each batch is partitioned on the ``by`` columns. If ``schema`` is omitted, it is inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        by: Sequence[str] = (),
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualify(path)
        self._schema = schema
        self._by = list(by)

    def folder(self, batch_id: str) -> str:
        return f"{self.path}/batch={quote(batch_id, safe='')}"

    def names(self) -> set[str]:
        return {
            unquote(folder.rpartition("/batch=")[2])
            for folder in self._files.glob(f"{self.path}/batch=*")
        }

    def has(self, batch_id: str) -> bool:
        return self._files.exists(self.folder(batch_id))

    def read(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), skipping any that don't exist."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        folders = set(
            map(
                self.folder,
                self.names() if batch_ids is None else filter(self.has, batch_ids),
            )
        )
        if self._by and folders:
            return _read_folders(reader.option("basePath", self.path), folders).drop(
                "batch"
            )
        return _read_folders(reader, folders)

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows as one batch. This is a no-op if the batch already exists."""
        batch_id = batch_id or uuid.uuid4().hex
        if not self.has(batch_id):
            with self._files.work_folder(self.path) as staging_dir:
                df.write.parquet(f"{staging_dir}/rows", partitionBy=self._by)
                self._files.rename(f"{staging_dir}/rows", self.folder(batch_id))

    def append_each(
        self, df: DataFrame, batch_ids: Sequence[str], batch_id_col: Column
    ) -> None:
        """Append several batches in one job, skipping those that already exist. A batch may be empty."""
        if missing_ids := [
            batch_id for batch_id in batch_ids if not self.has(batch_id)
        ]:
            indexed_df = df.withColumn(
                "batch", array_position(lit(missing_ids), batch_id_col)
            ).filter("batch > 0")
            with self._files.work_folder(self.path) as staging_dir:
                indexed_df.write.parquet(
                    f"{staging_dir}/rows", partitionBy=["batch", *self._by]
                )
                for index, batch_id in enumerate(missing_ids, 1):
                    self._files.make_folder(f"{staging_dir}/rows/batch={index}")
                    self._files.rename(
                        f"{staging_dir}/rows/batch={index}", self.folder(batch_id)
                    )


class Table:
    """A table that is overwritten in full or by partition. ``part`` is the partition expression, such as a row's day.

    The latest manifest in ``_current`` lists each partition's Parquet folder and a ``note`` of commit metadata, such as
    the publish time. ``schema`` allows the table to be read as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        part: Column | None = None,
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualify(path)
        self._part = part
        self._known = {"number": 0, "schema": schema, "folders": {}, "note": {}}

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def note(self) -> dict:
        return self._current()["note"]

    def parts_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self._part).distinct().collect()]

    def folders(self) -> dict[str, str]:
        """Map each partition to its folder. Any Parquet reader can load the table from these folders."""
        return {
            partition: f"{self.path}/{folder}"
            for partition, folder in self._current()["folders"].items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits don't affect the result."""
        folders = [
            folder
            for partition, folder in self.folders().items()
            if partitions is None or partition in partitions
        ]
        if self._known["schema"] is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return _read_folders(self.spark.read.schema(self._known["schema"]), folders)

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **note
    ) -> None:
        """Overwrite the whole table or only the given partitions. New columns read as null in other partitions."""
        retained_folders = (
            {}
            if partitions is None
            else {
                partition: folder
                for partition, folder in self.folders().items()
                if partition not in partitions
            }
        )
        new_folders = self._write(df)
        if conflicts := sorted(new_folders.keys() & retained_folders.keys()):
            raise ValueError(
                f"Rows belong to stored parts that aren't being replaced: {conflicts}"
            )
        self._switch(df.schema.toDDL(), retained_folders | new_folders, note)

    def point_to(self, other: "Table", **note) -> None:
        """Point this table at the current snapshot of ``other``, without copying data."""
        folders = other.folders()
        self._switch(other._known["schema"], folders, note)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"{self.path}/write-{uuid.uuid4().hex}"
        if self._part is None:
            df.write.parquet(folder)
            return {"all": folder}
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        df.withColumn("part", self._part).hint("rebalance", "part").write.parquet(
            folder, partitionBy="part"
        )
        return {
            path.rpartition("=")[2]: path
            for path in self._files.glob(f"{folder}/part=*")
        }

    def _pointer_path(self, version: int) -> str:
        return f"{self.path}/_current/{version:010d}.json"

    def _current(self) -> dict:
        if self._files.exists(self._pointer_path(self._known["number"] + 1)):
            self._known = json.loads(
                self._files.read_text(self._files.last(f"{self.path}/_current/*.json"))
            )
        return self._known

    def _switch(self, schema: str, folders: dict[str, str], note: dict) -> None:
        relative_folders = {
            partition: posixpath.relpath(folder, self.path)
            for partition, folder in folders.items()
        }
        manifest = {
            "number": self._current()["number"] + 1,
            "schema": schema,
            "folders": relative_folders,
            "note": note,
        }
        self._files.create_text(
            self._pointer_path(manifest["number"]), json.dumps(manifest)
        )
        self._known = manifest
