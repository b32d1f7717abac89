"""Test helpers for running DuckDB SQL over a dataset directory and comparing tables."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader

from slotcast.sources.dataset import SCHEMAS


def dataset_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    mode = rows.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return rows._jdf.queryExecution().explainString(mode)


@contextmanager
def recording_reads(monkeypatch) -> Iterator[list[str]]:
    """Record the paths passed to DataFrameReader.parquet while the context is active."""
    paths, read_parquet = [], DataFrameReader.parquet
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *args: paths.extend(args) or read_parquet(reader, *args),
        )
        yield paths


def rows_of(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_nan(value):
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def bag(rows) -> Counter:
    """Return the rows as a multiset, treating NaN values as equal."""
    rows = rows_of(rows) if isinstance(rows, pa.Table | DataFrame) else rows
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe schema or row differences, ignoring row order. Return an empty string if the tables match."""
    schemas = [
        [(f.name, str(f.type).split("<")[0]) for f in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} != {schemas[1]}"
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return ""
    return f"{len(extra)} unexpected rows, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"
