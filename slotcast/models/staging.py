"""Staging layer: the latest version of each slot, with UTC timestamps, fixed-precision decimals and trimmed strings."""

from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, trim, when

from slotcast.functions.parsing import parse_time
from slotcast.functions.times import (
    TimestampLike,
    as_utc,
    at,
    from_epoch,
    is_valid_epoch,
)
from slotcast.models.versions import (
    newest_first,
    newest_versions,
    latest_versions_with_ties,
)
from slotcast.operators.ranking import first_per_key
from slotcast.schema import (
    COORDINATE_TYPE,
    FLAT_COLUMNS,
    FLAT_TYPES,
    MEASURE_TYPE,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from slotcast.sources.tables import DEFAULT_DAY_PARTITION, Table, day_partition_name

# local_dt is UTC despite its name: the API writes dt_txt in UTC, and the city's offset isn't applied.
_STAGED_NAMES = {"dt": "dt_utc", "dt_txt": "local_dt"}
_RAW_NAMES = {staged: raw for raw, staged in _STAGED_NAMES.items()}

STAGING_COLUMNS = (
    *(
        _STAGED_NAMES.get(name, name)
        for name in FLAT_COLUMNS
        if name != "main_dew_point"
    ),
    "ingested_at",
)
TYPED_COLUMNS = (*STAGING_COLUMNS, "source_file_name")
SLOT_KEY_COLUMNS = ("city_id", "dt_utc")


def raw_names(columns: Sequence[str]) -> list[str]:
    """Map staging column names to their raw source column names."""
    return [_RAW_NAMES.get(name, name) for name in columns]


@cache
def typed(name: str) -> Column:
    """Return the expression that derives a staging column from raw data. Values that can't be cast become null."""
    raw_name = _RAW_NAMES.get(name, name)
    value = col(raw_name)
    if name in ("dt_utc", "city_sunrise", "city_sunset"):
        return from_epoch(value)
    if name == "local_dt":
        return parse_time(value)
    if FLAT_TYPES.get(raw_name) == "double":
        return value.try_cast(
            COORDINATE_TYPE if raw_name.startswith("city_coord_") else MEASURE_TYPE
        )
    return trim(value) if FLAT_TYPES.get(raw_name) == "string" else value


@cache
def _typed_with_alias(name: str) -> Column:
    return typed(name).alias(name)


def cast_raw_columns(
    raw: DataFrame, columns: Sequence[str] = TYPED_COLUMNS
) -> DataFrame:
    """Select ``columns``, cast to their staging types. Non-staging columns, including ``dt``, pass through unchanged."""
    return raw.select(*map(_typed_with_alias, columns))


def stage(raw: DataFrame, columns: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """Deduplicate to the latest version of each slot, then cast. Selecting fewer columns narrows the scan and shuffle."""
    return cast_raw_columns(newest_versions(raw, raw_names(columns)), columns)


def stage_with_ties(raw: DataFrame) -> DataFrame:
    """Stage raw rows and add ``tie_count``, which exceeds 1 when several versions share the latest ingestion time."""
    return cast_raw_columns(
        latest_versions_with_ties(raw), (*STAGING_COLUMNS, "tie_count")
    )


def ingested_before(raw: DataFrame, cutoff: TimestampLike) -> DataFrame:
    return raw.filter(col("ingested_at") < at(cutoff))


def ingested_by(raw: DataFrame, cutoff: TimestampLike) -> DataFrame:
    return raw.filter(col("ingested_at") <= at(cutoff))


def filter_non_null_slots(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null city ID and a valid slot time."""
    return raw.filter(col("city_id").isNotNull() & is_valid_epoch(col("dt")))


def stage_non_null_slots(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stage rows with non-null ``city_id`` and ``dt_utc``, returning those keys and the given columns."""
    return stage(filter_non_null_slots(raw), (*SLOT_KEY_COLUMNS, *columns))


def filter_versions_near(
    raw: DataFrame, timestamp: TimestampLike, tolerance: timedelta
) -> DataFrame:
    """Return enough raw rows to stage every slot whose ``local_dt`` is within ``tolerance`` of ``timestamp``.

    Filtering directly on ``dt_txt`` could drop a slot's latest version, so it is only used to find bounds on ``dt``,
    which is part of the slot key. Both predicates are pushed down to the scan, so files for other days are skipped.
    """
    start = (as_utc(timestamp) - tolerance).isoformat(" ", "seconds")
    end_exclusive = (as_utc(timestamp) + tolerance + timedelta(seconds=1)).isoformat(
        " ", "seconds"
    )
    in_range_df = raw.filter((col("dt_txt") >= start) & (col("dt_txt") < end_exclusive))
    min_dt, max_dt = in_range_df.agg(F.min("dt"), F.max("dt")).first()
    in_bounds = lit(False) if min_dt is None else col("dt").between(min_dt, max_dt)
    return raw.filter(in_bounds | col("dt").isNull() | ~is_valid_epoch(col("dt")))


def stage_as_of(
    raw: DataFrame, as_of_times: Sequence[TimestampLike], columns: Sequence[str]
) -> DataFrame:
    """Return the latest known version of each upcoming slot as of each timestamp, using a single scan."""
    candidates = (
        filter_non_null_slots(raw)
        .filter(col("ingested_at") <= at(max(map(as_utc, as_of_times))))
        .withColumn("as_of", explode(array(*map(at, as_of_times))))
        .filter(col("as_of").between(col("ingested_at"), typed("dt_utc")))
    )
    latest_df = first_per_key(
        candidates, ["city_id", "dt", "as_of"], newest_first(raw_names(columns))
    )
    return cast_raw_columns(latest_df, ("as_of", *SLOT_KEY_COLUMNS, *columns))


class SlotStore:
    """Table of the latest raw row per slot, partitioned so a batch reads and rewrites only the days it forecasts.

    Deduplication uses ``dt``, while the models use ``dt_txt``. A row goes to its day partition if both fall on the same
    day, and to a small default partition otherwise. A lookup of one day by either column reads at most two partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self._slot_day = day_partition_name(typed("dt_utc"))
        self._forecast_day = day_partition_name(typed("local_dt"))
        partition_expr = when(
            self._slot_day == self._forecast_day, self._slot_day
        ).otherwise(DEFAULT_DAY_PARTITION)
        self.table = Table(spark, path, schema, partition_expr)
        self._newest = merge_fn

    def last_batch(self) -> str:
        return self.table.note().get("batch", "")

    def changed_days(self) -> list[str]:
        """Return the ``dt_txt`` days with rows inserted, updated or deleted since the last ``settle``."""
        return self.table.note().get("changed_days", [])

    def apply(self, raw: DataFrame, batch_id: str) -> None:
        """Merge a batch of raw rows, including late-arriving data. Replaying the last batch is a no-op."""
        if batch_id == self.last_batch():
            return

        def select_days(df: DataFrame, is_incoming: bool) -> DataFrame:
            return df.select(self._slot_day, self._forecast_day, lit(is_incoming))

        day_pairs = (
            select_days(raw, True)
            .union(select_days(self.table.read([DEFAULT_DAY_PARTITION]), False))
            .distinct()
            .collect()
        )
        partitions = {slot_day for slot_day, _, is_incoming in day_pairs if is_incoming}
        affected = [
            (slot_day, forecast_day)
            for slot_day, forecast_day, _ in day_pairs
            if slot_day in partitions
        ]
        changed = {
            *self.changed_days(),
            *(partitions - {DEFAULT_DAY_PARTITION}),
            *(forecast_day for _, forecast_day in affected),
        }
        partitions |= {
            DEFAULT_DAY_PARTITION
            for slot_day, forecast_day in affected
            if slot_day != forecast_day
        }
        self.table.replace(
            self._newest(self.table.read(partitions), raw),
            partitions,
            batch=batch_id,
            changed_days=sorted(changed),
        )

    def settle(self) -> None:
        """Clear the changed days to record that all downstream models are up to date."""
        self.table.point_to(self.table, batch=self.last_batch())


def filter_forecast_days(versions: Table, days: Collection[str]) -> DataFrame:
    """Read the rows of a ``SlotStore`` table whose ``dt_txt`` falls on one of the given days."""
    df = versions.read(set(days) - {DEFAULT_DAY_PARTITION})
    if DEFAULT_DAY_PARTITION not in versions.folders():
        return df
    return df.unionByName(
        versions.read([DEFAULT_DAY_PARTITION]).filter(
            day_partition_name(typed("local_dt")).isin(list(days))
        )
    )


class StagingStore(SlotStore):
    """Staging table with tie counts. Stores *raw* rows because version ordering compares unrounded values."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{RAW_SCHEMA}, tie_count bigint", _merge_latest_versions
        )

    def rebuild(self, raw: DataFrame) -> None:
        """Overwrite the table with the latest version of each slot in ``raw``."""
        self.table.replace(latest_versions_with_ties(raw))

    def read(
        self, columns: Sequence[str] = (*STAGING_COLUMNS, "tie_count")
    ) -> DataFrame:
        return cast_raw_columns(self.table.read(), columns)


def _merge_latest_versions(stored: DataFrame, raw: DataFrame) -> DataFrame:
    versions = stored.unionByName(raw.select(*RAW_COLUMNS, lit(1).alias("tie_count")))
    return latest_versions_with_ties(versions, weight=col("tie_count"))
