"""Streaming jobs that monitor ingestion quality, freshness and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from slotcast.functions.times import seconds_between, start_of_hour
from slotcast.ingest.history import filter_successful_loads
from slotcast.models.staging import raw_names, cast_raw_columns
from slotcast.operators.checks import fails_any_check
from slotcast.operators.conform import union_batches
from slotcast.operators.merge import merge_batch
from slotcast.operators.sequences import merge_periods
from slotcast.quality.gates import WARN_AFTER
from slotcast.quality.suite import checked_columns, select_checks, staging_row_checks
from slotcast.schema import FILE_IDENTITY
from slotcast.sources.tables import Table, day_partition_name
from slotcast.streaming.job import StreamJob

# Maximum allowed latency between landing a file and loading it.
LOAD_DEADLINE = timedelta(hours=1)


class QualityMonitor(StreamJob):
    """Counts incoming rows, and those that fail the staging row checks, per ingestion hour.

    The state is only one row of counts per hour, so Spark manages it and the full result is published after each batch.
    """

    output_mode = "complete"
    _COUNTED = {
        "null_rows": "not_null",
        "range_rows": "accepted_range",
        "label_rows": "accepted_values",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        count_fields = ", ".join(
            f"{name} bigint" for name in ("row_count", *self._COUNTED, "bad_rows")
        )
        self.counts = Table(
            spark, f"{root}/counts", f"window_start timestamp_ntz, {count_fields}"
        )

    @staticmethod
    def inputs() -> list[str]:
        """Return the raw columns that the job reads."""
        return raw_names(checked_columns(staging_row_checks()))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        flags_df = cast_raw_columns(
            raw_df, checked_columns(staging_row_checks())
        ).select(
            start_of_hour(col("ingested_at")).alias("window_start"),
            *(
                fails_any_check(select_checks(check_type, model="staging")).alias(name)
                for name, check_type in self._COUNTED.items()
            ),
        )
        return flags_df.groupBy("window_start").agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in self._COUNTED),
            count_if(greatest(*self._COUNTED)).alias("bad_rows"),
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.counts.replace(batch_df)

    def read(self) -> DataFrame:
        return self.counts.read()


class FreshnessSessionizer(StreamJob):
    """Sessionizes each city's rows by ingestion time. A late row can extend a session or merge two.

    Sessions are hash-partitioned by city into ``num_buckets`` buckets, and a batch rewrites only the buckets it
    touches. The bucket count can't change for an existing table.
    """

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 32):
        super().__init__(spark, root)
        schema = "city_id bigint, start timestamp_ntz, end timestamp_ntz, rows bigint"
        self.periods = Table(
            spark,
            f"{root}/periods",
            schema,
            pmod(xxhash64("city_id"), num_buckets).cast("string"),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        ingested_at = col("ingested_at")
        return raw_df.select(
            "city_id",
            ingested_at.alias("start"),
            ingested_at.alias("end"),
            lit(1).alias("rows"),
        ).dropna()

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        merge_batch(
            self.periods,
            batch_df,
            lambda old, new: merge_periods(old.union(new), ["city_id"], WARN_AFTER),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.periods.read().select(
            "city_id",
            col("start").alias("first_ingested_at"),
            col("end").alias("last_ingested_at"),
            (col("end") + lit(WARN_AFTER)).alias("stale_after"),
            col("rows").alias("row_count"),
        )


class LoadLatencyMonitor(StreamJob):
    """Matches a stream of landed files with a stream of load events, regardless of arrival order.

    Both streams are aggregated into one stored row per file identity, which records whether the file has landed and
    its earliest load within the deadline.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "path string, etag string, modified_at timestamp_ntz, landed boolean, loaded_at timestamp_ntz"
        self.identities = Table(
            spark, f"{root}/identities", schema, day_partition_name(col("modified_at"))
        )

    def prepare(self, files_df: DataFrame, history_df: DataFrame) -> DataFrame:
        within_deadline = col("loaded_at").between(
            col("modified_at"), col("modified_at") + lit(LOAD_DEADLINE)
        )
        loads_df = (
            filter_successful_loads(history_df)
            .filter(within_deadline)
            .select(*FILE_IDENTITY, "loaded_at")
        )
        return union_batches(
            [files_df.select(*FILE_IDENTITY, lit(True).alias("landed")), loads_df]
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        merge_batch(self.identities, batch_df, self._fold, batch_id)

    @staticmethod
    def _fold(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        events_by_file = existing_df.unionByName(incoming_df).groupBy(*FILE_IDENTITY)
        return events_by_file.agg(
            bool_or("landed").alias("landed"), F.min("loaded_at").alias("loaded_at")
        )

    def read(self) -> DataFrame:
        latency = seconds_between(col("modified_at"), col("loaded_at"))
        return (
            self.identities.read()
            .filter("landed")
            .select(
                "path",
                "modified_at",
                "loaded_at",
                latency.alias("latency_seconds"),
                latency.isNull().alias("overdue"),
            )
        )
