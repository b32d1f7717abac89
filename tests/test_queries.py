"""Test every query that has an exact result against its SQL statement or a brute-force implementation."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from slotcast.catalog import discover_queries
from slotcast.statements import statement
from tests.support import dataset_dir, plan_of

QUERIES = discover_queries()

# Incremental and streaming jobs must produce the same result as a full recomputation.
EQUIVALENT_QUERIES = {
    "incremental_staging": "latest_forecast",
    "stream_daily_summary": "daily_summary",
}

# These queries have no exact expected result. test_estimates.py checks their accuracy instead.
APPROXIMATE_QUERIES = {
    "approx_overlap_by_day",
    "approx_measure_quantiles",
    "learn_temp_correction",
    "learn_precip_chance",
    "impute_wind_gust",
    "cluster_city_climates",
    "score_unusual_forecasts",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# These queries execute a month of runs sequentially, so they are submitted first.
SLOW_QUERIES = {
    "daily_run",
    "daily_run_restart",
    "retry_failed_extract",
    "mixed_runs_load_once",
}
PLAN_GUARD_KEY = "tests.guardPlans"


def _assert_scalable_plan(df: DataFrame) -> None:
    plan = plan_of(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def guarded_writes() -> Iterator[None]:
    """Check each write's plan for unscalable operators in sessions where ``PLAN_GUARD_KEY`` is enabled."""

    def add_plan_guard(original_write):
        def guarded_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            if writer._df.sparkSession.conf.get(PLAN_GUARD_KEY, "false") == "true":
                _assert_scalable_plan(writer._df)
            original_write(writer, *args, **kwargs)

        return guarded_write

    with pytest.MonkeyPatch.context() as patch:
        for file_format in ("parquet", "csv", "json"):
            patch.setattr(
                DataFrameWriter,
                file_format,
                add_plan_guard(getattr(DataFrameWriter, file_format)),
            )
        yield


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": dataset_dir("sf0.001"),
        "odd": dataset_dir("odd"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(
    spark, request, folders, guarded_writes
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected case. Queries run concurrently, as each leaves most cores idle on small data."""

    def run_query(name: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set(PLAN_GUARD_KEY, dataset == "awkward")
        result_df = QUERIES[name](session, folders[dataset])
        _assert_scalable_plan(result_df)
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_result"
    ]
    cases.sort(key=lambda case: case["name"] not in SLOW_QUERIES)
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_plan_guard_rejects_write_with_cross_join(spark, guarded_writes, tmp_path):
    session = spark.newSession()
    session.conf.set(PLAN_GUARD_KEY, True)
    with pytest.raises(AssertionError):
        session.range(2).crossJoin(session.range(2).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


def test_every_query_is_documented_with_its_docstring_summary():
    queries_doc = (Path(__file__).parent.parent / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in queries_doc
