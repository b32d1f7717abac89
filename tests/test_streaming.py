"""Tests for streaming jobs across restarts, crashes and batch replays."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.models.staging import StagingStore
from slotcast.schema import ANSWER_SCHEMA
from slotcast.sources.landing import stream_files
from slotcast.streaming.forecasts import (
    FactUpsert,
    StreamingOutlook,
    StreamingDailySummary,
)
from slotcast.streaming.ingest import FileIngest, ReloadDeduplicator
from slotcast.streaming.job import replay_tables
from slotcast.streaming.monitors import FreshnessSessionizer
from tests.builders import (
    LOADED,
    SLOT,
    make_api_response,
    make_csv_text,
    make_df,
    hours,
    payload,
    make_raw_df,
    make_raw_row,
)
from tests.support import bag, plan_of, recording_reads, rows_of


def test_file_ingest_is_exactly_once_across_restarts_and_crash(
    spark, tmp_path, monkeypatch
):
    partition_dir = tmp_path / "flat" / "dt=2026-03-09"
    partition_dir.mkdir(parents=True)

    def run_ingest(job: FileIngest | None = None) -> FileIngest:
        job = job or FileIngest(spark, str(tmp_path / "job"))
        job.catch_up(stream_files(spark, str(partition_dir.parent)))
        return job

    (partition_dir / "a.csv").write_text(make_csv_text([make_raw_row(city_id=1)]))
    failing_job = run_ingest()
    (partition_dir / "b.csv").write_text("CITY_ID,dt\n2,7\n")
    (partition_dir / "c.csv").write_text("city_id\n3\n11d\n")
    monkeypatch.setattr(failing_job.raw, "append", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run_ingest(failing_job)
    run_ingest()
    job = run_ingest()
    assert bag(job.read().select("city_id", "dt")) == bag(
        [(1, make_raw_row()["dt"]), (2, 7)]
    )
    assert rows_of(job.quarantine.read().drop("path")) == [
        (1, "number", "city_id", "11d")
    ]


@pytest.mark.parametrize(
    "kind",
    [FactUpsert, StreamingDailySummary, ReloadDeduplicator, FreshnessSessionizer],
)
def test_batch_replay_is_idempotent(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    batch_df = job.prepare(
        make_raw_df(spark, make_raw_row(), make_raw_row(), make_raw_row(city_id=None))
    )
    job.process(batch_df, "batch-0")
    rows_before = bag(job.read())
    job.process(batch_df, "batch-0")
    assert rows_before and bag(job.read()) == rows_before


def test_staging_store_counts_ties_across_batches_and_ignores_replays(spark, tmp_path):
    store = StagingStore(spark, str(tmp_path))
    store.apply(make_raw_df(spark, make_raw_row(main_temp=50.004, wind_deg=1)), "a")
    for _ in range(2):
        store.apply(
            make_raw_df(
                spark,
                make_raw_row(main_temp=50.001, wind_deg=2),
                make_raw_row(loaded=LOADED - hours(1)),
            ),
            "b",
        )
    assert rows_of(store.read(["wind_deg", "tie_count"])) == [(1, 2)]


@pytest.mark.parametrize("crashes", [False, True])
def test_revised_slot_date_removes_stale_daily_summary(
    spark, tmp_path, monkeypatch, crashes
):
    job = StreamingDailySummary(spark, str(tmp_path))
    job.process(
        job.prepare(
            make_raw_df(
                spark, make_raw_row(dt_txt="2026-01-01 00:00:00", main_temp_max=200.0)
            )
        ),
        "batch-0",
    )
    revision_df = job.prepare(
        make_raw_df(spark, make_raw_row(loaded=LOADED + hours(1)))
    )
    if crashes:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(job.summary, "replace", lambda *_: 1 / 0)
            job.process(revision_df, "batch-1")
    job.process(revision_df, "batch-1")
    assert rows_of(
        job.read().select("forecast_date", "temp_max", "forecast_periods")
    ) == [(date(2026, 3, 10), 130, 1)]


def _make_late_and_null_date_batch(spark, job):
    daily_rows = [
        make_raw_row(SLOT + hours(24 * n), LOADED + hours(24 * n), city_id=n)
        for n in range(10)
    ]
    job.process(job.prepare(make_raw_df(spark, *daily_rows)), "batch-0")
    return job.prepare(
        make_raw_df(
            spark,
            daily_rows[0],
            daily_rows[9],
            daily_rows[9] | {"dt_txt": None, "dt": None},
        )
    )


def test_streaming_summary_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    job = StreamingDailySummary(spark, str(tmp_path))
    batch_df = _make_late_and_null_date_batch(spark, job)
    with recording_reads(monkeypatch) as paths:
        job.process(batch_df, "batch-1")
    assert {path.rpartition("=")[2] for path in paths} == {
        "2026-03-10",
        "2026-03-19",
        "none",
    }
    assert job.read().count() == 11


def test_reload_deduplicator_prunes_unaffected_partitions(spark, tmp_path, monkeypatch):
    job = ReloadDeduplicator(spark, str(tmp_path))
    plans = []
    batch_df = _make_late_and_null_date_batch(spark, job)
    monkeypatch.setattr(job.passed, "append", lambda df, _: plans.append(plan_of(df)))
    job.process(batch_df, "batch-1")
    (partition_filters,) = re.findall("PartitionFilters: .*", plans[0])
    assert set(re.findall(r"2026-\d\d-\d\d", partition_filters)) == {
        "2026-03-09",
        "2026-03-18",
    }


def test_freshness_sessionizer_rewrites_only_affected_buckets(spark, tmp_path):
    job = FreshnessSessionizer(spark, str(tmp_path))
    batch_df = _make_late_and_null_date_batch(spark, job)
    folders_before = job.periods.folders()
    job.process(batch_df, "batch-1")
    assert (
        len(folders_before) > 5
        and len(job.periods.folders().items() - folders_before.items()) <= 2
    )


def test_rows_without_a_key_are_quarantined(spark, tmp_path):
    job = FactUpsert(spark, str(tmp_path))
    missing_key_rows = [make_raw_row(city_id=None), make_raw_row(dt_txt="tomorrow")]
    assert (
        replay_tables(
            job, make_raw_df(spark, make_raw_row(), *missing_key_rows)
        ).count()
        == 1
    )
    assert bag(job.quarantine.read()) == bag(make_raw_df(spark, *missing_key_rows))


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path):
    job = StreamingOutlook(spark, str(tmp_path))
    responses = [
        make_api_response(0, payload()),
        make_api_response(1, payload(), http_status=500),
        make_api_response(2, "[]"),
        make_api_response(3, {"city": {}}),
    ]
    assert replay_tables(job, make_df(spark, responses, ANSWER_SCHEMA)).count() == 1
    assert bag(job.quarantine.read().select("response_id", "reason")) == bag(
        [(1, "bad_status"), (2, "empty"), (3, "bad_list")]
    )


def test_reload_deduplicator_limits_output_file_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        make_raw_row(loaded=LOADED + hours(24 * day), city_id=city_id)
        for day in range(10)
        for city_id in range(40)
    ]
    job = ReloadDeduplicator(session, str(tmp_path))
    job.process(make_raw_df(session, *rows, *rows), "batch-0")
    assert bag(job.read()) == bag(make_raw_df(session, *rows))
    assert len(job.read().inputFiles()) < 10 + session.sparkContext.defaultParallelism
