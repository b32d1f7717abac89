"""The city dimension and the SCD Type 2 history of each city's name and population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, lit

from slotcast.functions.times import at, nullify_invalid_epoch, end_of_day
from slotcast.models.staging import cast_raw_columns
from slotcast.models.versions import newest_first
from slotcast.operators.history import merge_snapshots, build_scd2_history
from slotcast.operators.ranking import first_per_large_key, first_per_key
from slotcast.schema import RAW_COLUMNS, RAW_SCHEMA
from slotcast.session import materialize
from slotcast.sources.tables import Table

DIMENSION_COLUMNS = (
    "city_id",
    "city_name",
    "city_country",
    "city_population",
    "city_timezone",
    "city_coord_lat",
    "city_coord_lon",
)
TRACKED_COLUMNS = ("city_name", "city_population")
ATTRIBUTE_COLUMNS = ("city_id", *TRACKED_COLUMNS)


def build_city_dimension(staging: DataFrame) -> DataFrame:
    """Build the dimension from each city's latest forecast slot. A null slot time ranks as latest."""
    return first_per_key(staging, ["city_id"], [desc_nulls_first("dt_utc")]).select(
        *DIMENSION_COLUMNS
    )


def _latest_slot_first(columns: Sequence[str]) -> list[Column]:
    return [
        nullify_invalid_epoch(col("dt")).desc_nulls_first(),
        *newest_first(set(columns) - {"city_id"}),
    ]


def build_city_dimension_from_raw(
    raw: DataFrame, columns: Sequence[str] = DIMENSION_COLUMNS
) -> DataFrame:
    """Build the dimension directly from raw data, so each task shuffles one row per city instead of one per slot."""
    return cast_raw_columns(
        first_per_large_key(raw, ["city_id"], _latest_slot_first(columns)), columns
    )


class CityStore:
    """Stores the raw row for each city's latest slot, so the dimension can be built without scanning all slots."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, RAW_SCHEMA)

    def last_batch(self) -> str:
        return self._table.note().get("batch", "")

    def apply(self, raw: DataFrame, batch_id: str) -> None:
        combined = self._table.read().unionByName(raw.select(*RAW_COLUMNS))
        self._table.replace(
            first_per_key(combined, ["city_id"], _latest_slot_first(DIMENSION_COLUMNS)),
            batch=batch_id,
        )

    def read(self) -> DataFrame:
        return cast_raw_columns(self._table.read(), DIMENSION_COLUMNS)


def distinct_attributes(staging: DataFrame) -> DataFrame:
    """Return each city's distinct name and population pairs. Past slots keep old values, so cities can repeat."""
    return staging.select(*ATTRIBUTE_COLUMNS).distinct()


def snapshot_cities(history: Table, dimension: DataFrame, **note) -> None:
    """Merge city names and populations into the history table. ``dimension`` must have a ``snapshot_at`` column."""
    merge_snapshots(
        history,
        dimension.filter(col("city_id").isNotNull()),
        "city_id",
        TRACKED_COLUMNS,
        **note
    )


def derive_daily_snapshots(raw: DataFrame) -> DataFrame:
    """Return each city's dimension row at the end (``snapshot_at``) of every day on which it was replaced.

    A day's loads replace the row if their latest slot is at least as late as that of all earlier loads. A single
    pass over the raw data is therefore equivalent to rebuilding the dimension every night.
    """
    loads = raw.dropna(subset=["city_id", "ingested_at"]).withColumn(
        "snapshot_at", end_of_day(col("ingested_at"))
    )
    daily = first_per_large_key(
        loads, ["city_id", "snapshot_at"], _latest_slot_first(TRACKED_COLUMNS)
    )
    slot_epoch = coalesce(nullify_invalid_epoch(col("dt")), lit(2**63 - 1))
    is_latest = slot_epoch == F.max(slot_epoch).over(
        Window.partitionBy("city_id").orderBy("snapshot_at")
    )
    return cast_raw_columns(
        daily.withColumn("_furthest", is_latest).filter("_furthest"),
        (*ATTRIBUTE_COLUMNS, "snapshot_at"),
    )


def derive_city_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history in one query, equivalent to taking a snapshot at the end of every load day."""
    return build_scd2_history(derive_daily_snapshots(raw), "city_id", TRACKED_COLUMNS)


def replay_daily_snapshots(history: Table, raw: DataFrame) -> None:
    """Apply each load day's snapshot in order, writing the history after each. The raw data is read once."""
    snapshots = materialize(derive_daily_snapshots(raw), "city-states")
    for (snapshot_at,) in sorted(snapshots.select("snapshot_at").distinct().collect()):
        snapshot_cities(
            history, snapshots.filter(col("snapshot_at") == at(snapshot_at))
        )
