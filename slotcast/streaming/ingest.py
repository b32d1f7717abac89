"""Streaming ingestion jobs for the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from slotcast.ingest.strict_load import with_landing_date
from slotcast.operators.grouping import aggregate_in_ranges
from slotcast.schema import RAW_COLUMNS, RAW_SCHEMA
from slotcast.session import cached
from slotcast.sources.csv_files import bad_files, valid_records, parse_by_name
from slotcast.sources.landing import group_parts_by_file
from slotcast.sources.tables import BatchTable, day_partition_name
from slotcast.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Appends the records of each landed CSV file to a raw table. An invalid file is quarantined in full.

    The input stream must come from ``stream_files`` or have the ``path`` and ``content`` of each file.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.raw = BatchTable(spark, f"{root}/raw", f"path string, {RAW_SCHEMA}")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        files = with_landing_date(
            batch_df if "content" in batch_df.columns else group_parts_by_file(batch_df)
        )
        with cached(parse_by_name(files.drop("etag", "modified_at"))) as parsed_df:
            self.quarantine.append(bad_files(parsed_df), batch_id)
            self.raw.append(
                valid_records(parsed_df, self.quarantine.read([batch_id])), batch_id
            )

    def read(self) -> DataFrame:
        return self.raw.read()


class ReloadDeduplicator(StreamJob):
    """Deduplicates raw rows across batches, no matter how late a duplicate arrives.

    ``dropDuplicates`` would have to keep every row ever seen in its state store. The output table already holds
    them, and duplicates share a load time, so each batch is compared only with the matching ``load_day`` partitions.
    """

    # Ordering by day first means each task writes to one or two day partitions instead of all of them.
    _ORDER = ("load_day", "city_id", "dt")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.passed = BatchTable(
            spark, f"{root}/passed", f"{RAW_SCHEMA}, load_day string", by=["load_day"]
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        candidates = batch_df.withColumns(
            {"load_day": day_partition_name(col("ingested_at")), "seen": lit(False)}
        )
        if self.passed.names():
            load_days = [
                day for (day,) in candidates.select("load_day").distinct().collect()
            ]
            existing = self.passed.read().filter(col("load_day").isin(load_days))
            candidates = existing.withColumn("seen", lit(True)).unionByName(candidates)
        self.passed.append(
            aggregate_in_ranges(candidates, self._ORDER, self._unseen), batch_id
        )

    @staticmethod
    def _unseen(candidates: DataFrame) -> DataFrame:
        distinct_df = candidates.groupBy(*RAW_COLUMNS, "load_day").agg(
            bool_or("seen").alias("seen")
        )
        return distinct_df.filter(~col("seen")).drop("seen")

    def read(self) -> DataFrame:
        return self.passed.read().drop("load_day")
