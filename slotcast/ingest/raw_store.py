"""The append-only raw table and its load history."""

import json
import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from slotcast.schema import (
    FLAT_TYPES,
    LINEAGE_TYPES,
    LOAD_HISTORY_SCHEMA,
    RAW_TYPES,
    to_ddl,
)
from slotcast.session import limit_split_size
from slotcast.sources.filesystem import FileSystem
from slotcast.sources.tables import BatchTable


def count_loads(raw_df: DataFrame) -> DataFrame:
    """Count rows per ``dag_run_id`` and ``ingested_at``. The quality gates need only these counts."""
    return raw_df.groupBy("dag_run_id", "ingested_at").count()


class RawStore:
    """Stores raw rows and their load history, committed together. Load IDs sort in load order.

    Each load writes its history and then its rows under the same ID, and history is visible only for loads present
    in the raw table. A failure between the two writes therefore leaves a file neither loaded nor marked as loaded.

    ``types`` is the table's initial schema. ``earlier_rows`` and ``earlier_history`` are stored externally and are
    treated as preceding every load in this store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str] = RAW_TYPES,
        earlier_rows: DataFrame | None = None,
        earlier_history: DataFrame | None = None,
    ):
        limit_split_size(spark)
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._first_types = types
        self._earlier_rows = earlier_rows
        self._earlier_history = earlier_history
        self._history = BatchTable(spark, f"{path}/load_history", LOAD_HISTORY_SCHEMA)
        self._counts = BatchTable(
            spark,
            f"{path}/counts",
            "dag_run_id string, ingested_at timestamp_ntz, count bigint",
        )

    def types(self) -> dict[str, str]:
        """Return the current schema as a mapping of column name to type, with added columns last."""
        types = dict(self._first_types)
        for schema_file in self._files.glob(f"{self.path}/added_columns/*.json"):
            types |= json.loads(self._files.read_text(schema_file))
        return types

    def flat_types(self) -> dict[str, str]:
        """Return the current flat schema, which payloads are flattened to and files are expected to match."""
        return FLAT_TYPES | {
            name: dtype
            for name, dtype in self.types().items()
            if name not in LINEAGE_TYPES
        }

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add columns to the schema. Existing rows aren't rewritten and read as null in the new columns."""
        types = self.types()
        new_columns = {
            name: dtype for name, dtype in columns.items() if types.get(name) != dtype
        }
        all_names = [name.lower() for name in (*types, *new_columns)]
        for name, dtype in new_columns.items():
            if (
                dtype not in FLAT_TYPES.values()
                or all_names.count(name.lower()) > 1
                or not re.fullmatch(r"[^\W_]\w*", name)
            ):
                raise ValueError(f"The column {name} of type {dtype} can't be added")
        if new_columns:
            self._files.create_text(
                f"{self.path}/added_columns/{len(types):06d}.json",
                json.dumps(new_columns),
            )

    def loads(self) -> list[str]:
        return sorted(self._table().names())

    def rows_of(self, load_ids: Iterable[str]) -> DataFrame:
        return self._table().read(load_ids)

    def rows(self) -> DataFrame:
        return _after(self._earlier_rows, self._table().read())

    def history(self) -> DataFrame:
        return _after(self._earlier_history, self._history.read(self.loads()))

    def counts(self) -> DataFrame:
        """Return ``count_loads`` for the table, computed once per load. A group may span several rows."""
        load_ids = self.loads()
        for load_id in sorted(set(load_ids) - self._counts.names()):
            self._counts.append(count_loads(self.rows_of([load_id])), load_id)
        return _after(
            None if self._earlier_rows is None else count_loads(self._earlier_rows),
            self._counts.read(load_ids),
        )

    def record_load(self, df: DataFrame, history_df: DataFrame | None = None) -> None:
        load_id = f"{len(self.loads()) + 1:010d}-{uuid.uuid4().hex[:8]}"
        if history_df is not None:
            self._history.append(history_df, load_id)
        self._table().append(df, load_id)

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/forecasts", to_ddl(self.types()))


def _after(earlier_df: DataFrame | None, df: DataFrame) -> DataFrame:
    return (
        df
        if earlier_df is None
        else earlier_df.unionByName(df, allowMissingColumns=True)
    )
