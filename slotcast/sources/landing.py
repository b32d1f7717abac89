"""Landing zone for raw payloads and flat CSV, partitioned by date, on any file system that Spark can write to.

A run's output is written by many tasks, so ``output_<stamp>.csv`` is a folder of part files, each with a header.
Readers treat the parts as one logical file. Single files that other tools put in a date folder are read the same way.
"""

from collections.abc import Callable, Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
)

from slotcast.functions import names
from slotcast.functions.times import to_utc_ntz
from slotcast.operators.conform import without_non_finite
from slotcast.schema import FLAT_COLUMNS, LINEAGE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from slotcast.session import create_small_dataframe
from slotcast.sources.filesystem import FileSystem

# Spark's defaults would trim whitespace, truncate timestamps to milliseconds and escape quotes with a backslash.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_PAYLOAD_SCHEMA = (
    "response_id bigint, dag_run_id string, object_key string, body string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "path string, etag string, modified_at timestamp_ntz, "
    "parts array<struct<location: string, uri: string, bytes: long>>"
)
_PART_FILE_PATTERN = r"/batch-([^/]*)/part-[^/]*\z"


def _landed_path(physical_path: Column) -> Column:
    return regexp_replace(physical_path, _PART_FILE_PATTERN, "")


def _to_part_listing(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        col("path").alias("location"),
        col("_metadata.file_path").alias("uri"),
        col("length").alias("bytes"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
    )


def group_parts_by_file(parts: DataFrame) -> DataFrame:
    """Group part files into one row per landed file. The etag combines the batch ID, if any, and the total size."""
    batch_id = regexp_extract("location", _PART_FILE_PATTERN, 1)
    return (
        parts.groupBy(
            _landed_path(col("location")).alias("path"), batch_id.alias("batch")
        )
        .agg(
            concat_ws("/", batch_id, F.sum("bytes")).alias("etag"),
            F.max("modified_at").alias("modified_at"),
            collect_list(struct("location", "uri", "bytes")).alias("parts"),
        )
        .drop("batch")
    )


def batch_from_etag(etag: Column) -> Column:
    """Extract the batch ID from a landed file's etag. It is empty if another tool wrote the file."""
    return substring_index(etag, "/", 1)


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list each file's ``path``, ``etag``, ``modified_at`` and ``parts``, skipping missing locations."""
    existing_locations = [
        location
        for location in locations
        if FileSystem(spark, location).exists(location)
    ]
    if not existing_locations:
        return create_small_dataframe(spark, [], _LISTING_SCHEMA)
    return group_parts_by_file(
        _to_part_listing(
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(existing_locations)
        )
    )


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the metadata of new part files in a folder. Options such as ``maxBytesPerTrigger`` are passed to Spark."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_part_listing(
        reader.options(recursiveFileLookup=True, maxFileAge="36500d", **options).load(
            folder
        )
    )


def _write_folders(
    df: DataFrame, root: str, write_fn: Callable[[DataFrameWriter, str], None]
) -> None:
    """Write each row to its ``target`` folder under ``root``, in one job and without a shuffle.

    Folders become visible only after the whole job succeeds. Existing folders are left unchanged.
    """
    fs = FileSystem(df.sparkSession, root)
    with fs.work_folder(root) as staging_dir:
        write_fn(df.write.partitionBy("target"), f"{staging_dir}/rows")
        for staged_path in fs.glob(f"{staging_dir}/rows/target=*"):
            target_path = f"{root}/{unquote(staged_path.rpartition('/target=')[2])}"
            if not fs.exists(target_path):
                fs.rename(staged_path, target_path)


def write_csv(
    df: DataFrame,
    root: str,
    path: Column,
    batch_id: Column,
    columns: Iterable[str] = FLAT_COLUMNS,
) -> None:
    """Write flat and lineage columns as CSV to each row's path under ``root``. Existing batches are left unchanged."""
    output_df = df.select(
        *columns,
        *LINEAGE_COLUMNS,
        concat(path, lit("/batch-"), batch_id).alias("target"),
    )
    _write_folders(
        without_non_finite(output_df),
        root,
        lambda writer, output_path: writer.options(**_LOSSLESS_CSV_OPTIONS).csv(
            output_path
        ),
    )


class LandingZone:
    """Reads and writes the landed files under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, kind: str, day: date | None = None) -> str:
        return f"{self.root}/{names.kind_folder(kind)}" + (
            "" if day is None else f"/dt={day.isoformat()}"
        )

    def land_payloads(self, responses: DataFrame) -> None:
        """Write unmodified response bodies by ``landing_date`` and ``batch``, keyed on ``city`` and ``run_ts``.

        One file per body would create millions of small files, so the bodies in a task share a JSON Lines file,
        with one body and its object key per line.
        """
        key = names.object_key(
            "raw",
            col("landing_date"),
            names.build_payload_name(col("city"), col("run_ts")),
        )
        folder = names.object_key(
            "raw", col("landing_date"), concat(lit("batch-"), "batch")
        )
        records = responses.select(
            "response_id",
            "dag_run_id",
            key.alias("object_key"),
            "body",
            folder.alias("target"),
        )
        _write_folders(records, self.root, DataFrameWriter.json)

    def payloads(self, batches: Iterable[tuple[date, str]]) -> DataFrame:
        """Read the payloads for the given ``(landing date, batch ID)`` pairs. The ID ``*`` matches all batches."""
        fs = FileSystem(self.spark, self.root)
        folders = {
            path
            for day, batch_id in batches
            for path in fs.glob(f"{self.folder('raw', day)}/batch-{batch_id}")
        }
        if not folders:
            return create_small_dataframe(self.spark, [], _PAYLOAD_SCHEMA)
        reader = self.spark.read.schema(_PAYLOAD_SCHEMA).options(
            recursiveFileLookup=True, mode="FAILFAST"
        )
        return reader.json(sorted(folders))

    def payload_files(self, day: date) -> DataFrame:
        """Return a date's payloads as logical files, each with a ``path`` and ``content``."""
        return self.payloads([(day, "*")]).select(
            col("object_key").alias("path"), col("body").alias("content")
        )

    def land_rows(
        self,
        df: DataFrame,
        landing_date: Column,
        file_name: Column,
        batch_id: Column,
        columns: Iterable[str] = FLAT_COLUMNS,
    ) -> None:
        """Write raw rows as CSV, partitioned by landing date. Rows with a null date go to a separate folder."""
        write_csv(
            df,
            self.root,
            names.object_key("flat", landing_date, file_name),
            batch_id,
            columns,
        )

    def flat_files(self, days: Iterable[date] | None = None) -> DataFrame:
        """List the landed CSV files for the given dates (all dates by default), one row per file."""
        folders = (
            [self.folder("flat")]
            if days is None
            else {self.folder("flat", day) for day in days}
        )
        return list_files(self.spark, *folders)

    def landed_rows(self) -> DataFrame:
        """Read the rows written by ``land_rows``, adding ``landing_date``. Only empty fields are read as null."""
        if not FileSystem(self.spark, self.root).exists(self.folder("flat")):
            return create_small_dataframe(
                self.spark, [], f"landing_date date, {RAW_SCHEMA}"
            )
        # Recursive lookup disables partition discovery, which would overwrite the dt column with the folder's date.
        reader = self.spark.read.options(
            recursiveFileLookup=True,
            multiLine=True,
            mode="FAILFAST",
            **_LOSSLESS_CSV_OPTIONS,
        )
        landing_date = names.landing_date(_landed_path(col("_metadata.file_path")))
        return (
            reader.schema(RAW_SCHEMA)
            .csv(self.folder("flat"))
            .select(landing_date.alias("landing_date"), *RAW_COLUMNS)
        )
