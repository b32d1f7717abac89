"""Merge incoming rows into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from slotcast.sources.tables import Table


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows with all source rows that share their key, keeping unmatched rows from both sides.

    Keys containing a null never match. Columns missing from either side are filled with null.
    """
    unmatched_df = target_df.join(
        source_df.select(*keys).dropna().distinct(), list(keys), "left_anti"
    )
    return unmatched_df.select(*target_df.columns).unionByName(
        source_df, allowMissingColumns=True
    )


def merge_batch(
    table: Table,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: str,
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing rows in those partitions, source_df)``.

    Rows that ``merge_fn`` can match must be in the same partition. Replaying the last batch is a no-op.
    """
    if table.note().get("batch") != batch_id:
        partitions = table.parts_of(source_df) if table.exists() else []
        table.replace(
            merge_fn(table.read(partitions), source_df), partitions, batch=batch_id
        )
