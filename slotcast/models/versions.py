"""Version ordering for deduplicating raw rows.

The latest row has the greatest ``ingested_at`` (null is oldest). Ties are broken by the greatest ``source_file_name``
(null is newest), then by the greatest value of each remaining column in schema order (null is least, NaN greatest).
This is a total order, so results are deterministic regardless of partitioning or task retries.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lit,
    rank,
    row_number,
    struct,
)

from slotcast.functions.times import nullify_invalid_epoch
from slotcast.operators.grouping import Keys, reduce_per_key
from slotcast.operators.ranking import first_in_bounded_tasks
from slotcast.schema import RAW_COLUMNS

RAW_SLOT_KEY_COLUMNS = ["city_id", "dt"]

_PRIMARY_SORT_COLUMNS = ("ingested_at", "source_file_name")
_VERSION_ORDER_COLUMNS = (
    *_PRIMARY_SORT_COLUMNS,
    *(name for name in RAW_COLUMNS if name not in _PRIMARY_SORT_COLUMNS),
)


def version_order_columns(
    required_columns: Iterable[str] = RAW_COLUMNS,
) -> tuple[str, ...]:
    """Return the version sort columns up to and including the last required column.

    Rows that tie on this prefix are equal in all required columns, so the remaining columns can be pruned.
    """
    return _VERSION_ORDER_COLUMNS[
        : max(
            map(
                _VERSION_ORDER_COLUMNS.index,
                (*_PRIMARY_SORT_COLUMNS, *required_columns),
            )
        )
        + 1
    ]


@cache
def _sort_key(name: str, descending: bool) -> Column:
    if name == "source_file_name":
        return desc_nulls_first(name) if descending else asc_nulls_last(name)
    return desc_nulls_last(name) if descending else asc_nulls_first(name)


def newest_first(required_columns: Iterable[str] = RAW_COLUMNS) -> list[Column]:
    return [
        _sort_key(name, descending=True)
        for name in version_order_columns(required_columns)
    ]


def oldest_first(required_columns: Iterable[str] = RAW_COLUMNS) -> list[Column]:
    return [
        _sort_key(name, descending=False)
        for name in version_order_columns(required_columns)
    ]


def version(columns: Collection[str]) -> Column:
    """Build a struct of ``columns`` that compares greater for the newer of two rows equal in all other columns."""
    tiebreakers = (
        name
        for name in _VERSION_ORDER_COLUMNS
        if name in columns and name not in _PRIMARY_SORT_COLUMNS
    )
    return struct(
        "ingested_at",
        isnull("source_file_name").alias("unnamed"),
        "source_file_name",
        *tiebreakers
    )


def slot_key() -> list[Column]:
    """Return the raw key expressions: city ID and slot time. Out-of-range epochs become null, as they do when cast."""
    return [col("city_id"), nullify_invalid_epoch(col("dt"))]


def newest_versions(
    raw: DataFrame, required_columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return the required columns of the latest raw row for each slot."""
    return first_in_bounded_tasks(
        raw, slot_key(), newest_first(set(required_columns) - {"city_id"})
    ).select(*required_columns)


def latest_versions_with_ties(
    raw: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return the latest raw row per slot, with ``tie_count`` counting the slot's rows that share its ``ingested_at``.

    ``weight`` is the number of source rows each input row represents.
    """
    weight = lit(1) if weight is None else weight
    city_id, slot_time = slot_key()
    versions = raw.select(
        *RAW_COLUMNS, weight.cast("bigint").alias("tie_count"), slot_time.alias("_time")
    )
    return reduce_per_key(
        versions, [city_id, "_time"], _deduplicate_with_tie_count
    ).drop("_time")


def _deduplicate_with_tie_count(versions: DataFrame, keys: Keys) -> DataFrame:
    """Keep the latest row per key, summing ``tie_count`` over the rows with the latest ingestion time."""
    slot_window = Window.partitionBy(*keys)
    by_ingestion = slot_window.orderBy(_sort_key("ingested_at", descending=True))
    by_version = slot_window.orderBy(*newest_first())
    unbounded_window = by_version.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.withColumn("_rank", rank().over(by_ingestion))
        .filter(col("_rank") == 1)
        .withColumns(
            {
                "_rank": row_number().over(by_version),
                "tie_count": F.sum("tie_count").over(unbounded_window),
            }
        )
        .filter(col("_rank") == 1)
        .drop("_rank")
    )
