"""A Parquet row group of any size is read by a single task. Queries must avoid sorting in that task and still return the same results."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, desc, spark_partition_id

from slotcast.catalog import discover_queries
from slotcast.operators import grouping
from slotcast.operators.ranking import first_per_key
from slotcast.session import materialize
from slotcast.statements import has_statement, statement
from tests.builders import LOADED, make_raw_row, write_dataset
from tests.support import diff_tables, run_sql

QUERIES = [
    "latest_forecast",
    "build_models",
    "incremental_staging",
    "append_new_columns",
    "upsert_forecast_fact",
    "check_accepted_values",
    "check_unique_combination",
    "country_daily_summary",
    "daily_summary",
    "learn_temp_correction",
    "snapshot_city_history",
    "stream_daily_summary",
    "approx_measure_quantiles",
]
EQUIVALENT_QUERIES = {
    "incremental_staging": "latest_forecast",
    "stream_daily_summary": "daily_summary",
}


def _sorts_raw_scan_without_shuffle(plan: str) -> bool:
    """Return whether the plan sorts a scan of the raw table with no shuffle in between."""
    ancestors: list[tuple[int, str]] = []
    for indent, operator, details in re.findall(
        r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE
    ):
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < len(indent)]
        if (
            operator == "FileScan"
            and "raw_forecasts.parquet" in details
            and ancestors
            and ancestors[-1][1] == "Sort"
        ):
            return True
        if operator in ("Sort", "Exchange"):
            ancestors.append((len(indent), operator))
    return False


@contextmanager
def _capture_plans_with_small_tasks() -> Iterator[list[str]]:
    """Lower the per-task row limits to force the large-table code paths, and capture the plan of each Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(vars(grouping), "ROWS_PER_TASK", 60)
        patch.setitem(vars(grouping), "MAX_ROWS_PER_TASK", 60)
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield plans


@pytest.mark.parametrize("name", QUERIES)
def test_raw_rows_are_repartitioned_before_sorting(spark, awkward_dir, tmp_path, name):
    session = spark.newSession()
    query = discover_queries()[name]
    statement_name = EQUIVALENT_QUERIES.get(name, name)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with _capture_plans_with_small_tasks() as plans:
        query(session, awkward_dir).write.parquet(str(tmp_path / "result"))
    assert any("raw_forecasts.parquet" in plan for plan in plans) and not any(
        map(_sorts_raw_scan_without_shuffle, plans)
    )
    assert any("REPARTITION_BY_NUM" in plan for plan in plans)

    expected = (
        run_sql(statement(statement_name), awkward_dir)
        if has_statement(statement_name)
        else query(spark, awkward_dir).toArrow()
    )
    assert (
        diff_tables(session.read.parquet(str(tmp_path / "result")).toArrow(), expected)
        == ""
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_partition_sizes_stay_bounded_with_skewed_keys(spark, monkeypatch, count):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    skewed_df = spark.range(count, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, id DIV 30, NULL) AS family",
        "IF(id % 3 = 1, NULL, id DIV 12) AS member",
        "id",
    )
    keys = ["family", "member"]
    order_by = [desc("id")]
    partition_sizes = []

    def get_latest_records(df, group_keys):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return first_per_key(df, group_keys, order_by)

    reduced_df = grouping.reduce_per_key(skewed_df, keys, get_latest_records)
    assert (
        diff_tables(
            reduced_df.toArrow(), first_per_key(skewed_df, keys, order_by).toArrow()
        )
        == ""
    )
    assert max(partition_sizes) <= 400


@pytest.mark.parametrize(
    ("rows", "tasks"), [(10, 8), (10_000_000, 50), (200_000_000, 200), (1 << 30, 1024)]
)
def test_task_count_scales_with_row_count(rows, tasks):
    assert grouping.task_count(rows, cores=8) == tasks


def test_tie_counts_are_summed_across_partitions_of_skewed_slot(spark, tmp_path):
    rows = [
        make_raw_row(main_temp=float(n % 7), ingested_at=LOADED if n % 3 else None)
        for n in range(300)
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_forecasts=[*rows, *[make_raw_row(city_id=None, ingested_at=None)] * 100],
    )
    with _capture_plans_with_small_tasks():
        staged = discover_queries()["latest_forecast"](spark, data_dir).toArrow()
    assert sorted(staged["tie_count"].to_pylist()) == [100, 200]
    assert diff_tables(staged, run_sql(statement("latest_forecast"), data_dir)) == ""


def test_partitioned_materialize_writes_without_sort(spark):
    session = spark.newSession()
    materialized_df = materialize(
        session.range(30).withColumn("part", col("id") % 3), "parts", by=["part"]
    )
    (plan,) = _get_executed_write_plans(session, "/parts-")
    assert (
        "Sort" not in plan
        and session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )
    assert sorted(materialized_df.collect()) == [(n, n % 3) for n in range(30)]


def _get_executed_write_plans(spark, path_pattern: str) -> list[str]:
    """Return the plans of recent writes to matching paths, including any sort Spark adds for a partitioned write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    return [
        plan for plan in plans if re.search(rf"Arguments: file:\S*{path_pattern}", plan)
    ]


def test_stream_input_batches_are_written_without_sort(spark, tmp_path):
    discover_queries()["stream_daily_summary"](
        spark, write_dataset(tmp_path, raw_forecasts=[make_raw_row()])
    )
    assert "Sort" not in _get_executed_write_plans(spark, "/waiting/")[-1]
