"""Handle schema drift by conforming input to a fixed set of columns, and add lineage metadata."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slotcast.functions.parsing import nullify_non_finite
from slotcast.schema import LINEAGE_COLUMNS, LINEAGE_TYPES


def align_to_table(
    df: DataFrame, table_columns: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    """Drop columns missing from the target table, if one exists. Return the result and the dropped column names."""
    if table_columns is None:
        return df, []
    extra_columns = [name for name in df.columns if name not in table_columns]
    return df.drop(*extra_columns), extra_columns


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def without_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since CSV files and most databases can't represent them."""
    return df.withColumns(
        {
            name: nullify_non_finite(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def add_lineage_columns(
    df: DataFrame,
    file_name: Column,
    file_ts: Column,
    run_id: Column,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Append the four lineage columns, replacing any existing ones. ``ingested_at`` defaults to ``file_ts``."""
    values = (
        file_name,
        file_ts,
        file_ts if ingested_at is None else ingested_at,
        run_id,
    )
    lineage = [
        value.cast(dtype).alias(name)
        for value, (name, dtype) in zip(values, LINEAGE_TYPES.items())
    ]
    return df.select(
        *(name for name in df.columns if name not in LINEAGE_COLUMNS), *lineage
    )
