"""Tests that input splits stay bounded, so task count rather than task size grows with the table."""

import pytest

from slotcast import session as sessions
from slotcast.catalog import discover_queries
from slotcast.ingest.raw_store import RawStore
from slotcast.sources.dataset import read_raw
from tests.builders import LOADED, make_raw_row, make_run_row, write_dataset

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SORTING_QUERIES = [
    "gated_refresh",
    "reopen_published_models",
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


@pytest.fixture
def session(spark):
    """Return a session that fills input splits to their size limit, as Spark does for large tables."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return isolated_session


def test_many_raw_files_are_not_packed_into_one_task(session, tmp_path):
    session.range(12, numPartitions=12).toDF("city_id").write.parquet(
        str(tmp_path / "raw_forecasts.parquet")
    )
    raw_df = read_raw(session, str(tmp_path))
    assert (raw_df.rdd.getNumPartitions(), raw_df.count()) == (3, 12)


def test_raw_store_is_read_in_bounded_splits(session, tmp_path):
    store = RawStore(session, str(tmp_path))
    store.record_load(session.range(12, numPartitions=12).toDF("city_id"))
    assert (store.rows().rdd.getNumPartitions(), store.rows().count()) == (3, 12)


@pytest.mark.parametrize(
    ("own", "used"), [("8MB", "8MB"), ("4096", "4096"), ("1g", str(16 << 20))]
)
def test_split_size_is_lowered_only_when_above_limit(session, own, used):
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    sessions.limit_split_size(session)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == used


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_queries_that_sort_raw_rows_limit_split_size(session, tmp_path, name):
    data_dir = write_dataset(
        tmp_path,
        raw_forecasts=[make_raw_row()],
        extract_runs=[make_run_row("other", LOADED)],
    )
    discover_queries()[name](session, data_dir)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(16 << 20)
