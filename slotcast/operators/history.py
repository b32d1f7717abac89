"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key, with its validity interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lag, lead, lit, md5, struct

from slotcast.errors import DuplicateKeyError
from slotcast.sources.tables import Table


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from snapshots, where each input row is one key's state at ``snapshot_at``.

    A version starts at a key's first snapshot and whenever a tracked column changes, using null-safe comparison.
    A key missing from later snapshots keeps its last version open. Each window partition holds one row per snapshot.
    """
    window = Window.partitionBy(key).orderBy("snapshot_at")
    state = struct(*tracked_columns)
    changes = snapshots.withColumn(
        "_changed", ~lag(state).over(window).eqNullSafe(state)
    ).filter("_changed")
    return changes.select(
        key,
        *tracked_columns,
        md5(concat_ws("|", key, "snapshot_at")).alias("scd_id"),
        col("snapshot_at").alias("updated_at"),
        col("snapshot_at").alias("valid_from"),
        lead("snapshot_at").over(window).alias("valid_to"),
    )


def apply_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Apply snapshots to a history, ignoring rows at or before the ``valid_from`` of their key's current version."""
    incoming_df = snapshots.select(key, *tracked_columns, "snapshot_at")
    if history is None:
        return build_scd2_history(incoming_df, key, tracked_columns)
    existing_df = history.select(
        key, *tracked_columns, col("valid_from").alias("snapshot_at"), "valid_from"
    )
    is_new = coalesce(
        col("snapshot_at") > F.max("valid_from").over(Window.partitionBy(key)),
        lit(True),
    )
    combined_df = existing_df.unionByName(
        incoming_df, allowMissingColumns=True
    ).withColumn("_new", is_new)
    return build_scd2_history(
        combined_df.filter(col("_new") | col("valid_from").isNotNull()),
        key,
        tracked_columns,
    )


def merge_snapshots(
    table: Table, snapshots: DataFrame, key: str, tracked_columns: Sequence[str], **note
) -> None:
    """Merge snapshots into a history table. Raise ``DuplicateKeyError`` before writing if a snapshot repeats a key."""
    duplicate = (
        snapshots.groupBy(key, "snapshot_at").count().filter(col("count") > 1).first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"A snapshot has {duplicate['count']} rows with {key} = {duplicate[key]}"
        )
    table.replace(
        apply_snapshots(
            table.read() if table.exists() else None, snapshots, key, tracked_columns
        ),
        **note,
    )


def join_point_in_time(
    df: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``time_column``."""
    versions = history.withColumnRenamed(key, "_key")
    is_valid = (col("valid_from") <= col(time_column)) & (
        col("valid_to").isNull() | (col(time_column) < col("valid_to"))
    )
    return df.join(versions, (col(key) == col("_key")) & is_valid, "left").drop("_key")
