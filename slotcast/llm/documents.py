"""Build document join keys and join a job's findings back to the source rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    xxhash64,
)

from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from ``doc_id`` and a text hash, which distinguishes texts that share an id."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(docs).alias("key"), "text")


def with_findings(
    df: DataFrame,
    findings: DataFrame,
    columns_fn: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Add or replace the columns that ``columns_fn`` derives from each row's findings.

    ``findings`` has a join column ``key`` (the document key by default) and a few small fields. ``columns_fn``
    receives each row's sorted, deduplicated array of findings, which may be empty. ``df`` is shuffled only if the
    findings are too large to broadcast.
    """
    materialized = materialize(findings, "findings")
    finding = struct(*(name for name in materialized.columns if name != "key"))
    grouped = materialized.groupBy(col("key").alias("_key")).agg(
        sort_array(collect_set(finding)).alias("_found")
    )
    key = document_key(df) if key is None else key
    joined = df.join(
        broadcast_if_small(grouped, materialized.count()),
        key == grouped["_key"],
        "left",
    )
    return joined.withColumns(columns_fn(coalesce(grouped["_found"], array()))).drop(
        grouped["_key"], grouped["_found"]
    )


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {
        column.lower() for table in (df, *other_dfs) for column in table.columns
    }
    while name in existing_names:
        name = f"_{name}"
    return name
