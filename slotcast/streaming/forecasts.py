"""Streaming jobs that maintain the latest forecasts, even when versions arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, when

from slotcast.ingest import answers, payloads
from slotcast.models.forecasts import FACT_COLUMNS, SUMMARY_INPUTS, summarize_days
from slotcast.models.staging import (
    SlotStore,
    filter_forecast_days,
    raw_names,
    cast_raw_columns,
    typed,
)
from slotcast.models.versions import (
    newest_first,
    newest_versions,
    version_order_columns,
)
from slotcast.operators.merge import merge_batch
from slotcast.operators.ranking import first_per_key
from slotcast.schema import FLAT_TYPES, RAW_SCHEMA, RAW_TYPES, to_ddl
from slotcast.session import cached, run_concurrently, create_small_dataframe
from slotcast.sources.json_files import allow_duplicate_keys
from slotcast.sources.tables import BatchTable, Table, day_partition_name
from slotcast.streaming.job import StreamJob


class FactUpsert(StreamJob):
    """Upserts raw rows into a fact table keyed on city and local time. Rows missing either key are quarantined.

    Each stored row keeps its raw values in ``version``, so that it is only ever replaced by a newer row.
    """

    COLUMNS = (*FACT_COLUMNS, "source_file_name")
    _VERSION = version_order_columns(raw_names(COLUMNS))

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = self._as_stored(
            create_small_dataframe(spark, [], RAW_SCHEMA)
        ).schema.toDDL()
        self.fact = Table(
            spark, f"{root}/fact", schema, day_partition_name(col("local_dt"))
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine", RAW_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        incoming = batch_df.withColumn("local_dt", typed("local_dt"))
        has_key = col("city_id").isNotNull() & col("local_dt").isNotNull()
        run_concurrently(
            self.spark,
            lambda: merge_batch(
                self.fact, incoming.filter(has_key), self._newest, batch_id
            ),
            lambda: self.quarantine.append(
                incoming.filter(~has_key).drop("local_dt"), batch_id
            ),
        )

    def _newest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        versions = existing.select("version.*", "local_dt").unionByName(
            incoming.select(*self._VERSION, "local_dt")
        )
        return self._as_stored(
            first_per_key(
                versions, ["city_id", "local_dt"], newest_first(self._VERSION)
            )
        )

    def _as_stored(self, raw_df: DataFrame) -> DataFrame:
        return cast_raw_columns(
            raw_df.withColumn("version", struct(*self._VERSION)),
            (*self.COLUMNS, "version"),
        )

    def read(self) -> DataFrame:
        return self.fact.read().drop("version")


class StreamingDailySummary(StreamJob):
    """Maintains the daily summary incrementally.

    A revised slot's old value can't be retracted from a minimum, so the job stores each slot's latest version and
    recomputes only the affected days: those that the batch's slots fall on now or fell on before.
    """

    INPUTS = version_order_columns(raw_names(SUMMARY_INPUTS))

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        column_types = {name: RAW_TYPES[name] for name in self.INPUTS}
        self.slots = SlotStore(
            spark, f"{root}/slots", to_ddl(column_types), self._newest
        )
        schema = self._summarize(self.slots.table.read([])).schema.toDDL()
        self.summary = Table(
            spark, f"{root}/summary", schema, day_partition_name(col("forecast_date"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.INPUTS)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.slots.apply(batch_df, batch_id)
        changed_days = self.slots.changed_days()
        self.summary.replace(
            self._summarize(filter_forecast_days(self.slots.table, changed_days)),
            changed_days,
        )
        self.slots.settle()

    def _newest(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return newest_versions(existing.unionByName(incoming), self.INPUTS)

    @staticmethod
    def _summarize(slots: DataFrame) -> DataFrame:
        return summarize_days(cast_raw_columns(slots, SUMMARY_INPUTS))

    def read(self) -> DataFrame:
        return self.summary.read()


class StreamingOutlook(StreamJob):
    """Maintains each slot's most recently requested forecast from API responses. Invalid responses are quarantined."""

    _MEASURES = (
        "main_temp",
        "main_humidity",
        "wind_speed",
        "pop",
        "rain_3h",
        "snow_3h",
    )
    _VALUES = {
        name: FLAT_TYPES[name]
        for name in ("city_id", "dt", "city_name", *_MEASURES, "weather_main")
    }
    _ORIGIN = {
        "response_id": "bigint",
        "requested_at": "timestamp_ntz",
        "entry_no": "int",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        allow_duplicate_keys(spark)
        schema = to_ddl(self._VALUES | self._ORIGIN)
        self.outlook = Table(
            spark, f"{root}/outlook", schema, day_partition_name(typed("dt_utc"))
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejection_reason = when(col("outcome") != answers.OK, col("outcome")).otherwise(
            col("payload_error")
        )
        return answers.classify_responses(stream).select(
            *stream.columns, "document", rejection_reason.alias("reason")
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        is_valid = col("reason").isNull()
        entries = payloads.flatten(
            batch_df.filter(is_valid), ["response_id", "requested_at"], self._VALUES
        )
        with cached(entries.dropna(subset=["city_id", "dt"])) as valid_entries:
            run_concurrently(
                self.spark,
                lambda: merge_batch(
                    self.outlook, valid_entries, self._newest, batch_id
                ),
                lambda: self.quarantine.append(
                    batch_df.filter(~is_valid).drop("document"), batch_id
                ),
            )

    @staticmethod
    def _newest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        order_by = [desc("requested_at"), desc("response_id"), desc("entry_no")]
        return first_per_key(
            existing.unionByName(incoming), ["city_id", "dt"], order_by
        )

    def read(self) -> DataFrame:
        return self.outlook.read().drop("entry_no")
