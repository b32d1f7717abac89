"""End-to-end tests of the daily and manual jobs, the model refresh and the CLI, using synthetic API responses."""

import json
from datetime import date, datetime

import pytest

from slotcast.cli import main
from slotcast.errors import QualityGateError
from slotcast.ingest.raw_store import count_loads
from slotcast.models.layers import MODELS, Marts
from slotcast.models.queries import snapshot_city_history
from slotcast.plans import queries
from slotcast.plans.daily import STEPS, DailyJob
from slotcast.plans.manual import run_manually
from slotcast.plans.refresh import build_unchecked, refresh
from slotcast.plans.warehouse import Journal, Run, Warehouse
from slotcast.quality import gates
from slotcast.schema import ANSWER_SCHEMA
from slotcast.session import create_small_dataframe
from slotcast.sources import api
from slotcast.sources.tables import Table
from tests import brute_force_jobs
from tests.builders import (
    LOADED,
    SLOT,
    make_api_response,
    make_csv_text,
    entry,
    make_df,
    hours,
    payload,
    make_raw_df,
    make_raw_row,
    make_run_row,
    write_dataset,
)
from tests.support import bag, dataset_dir, recording_reads, rows_of


def _make_forecast_payload(humidity=60, wind=5.0, slots=4, **city_fields) -> dict:
    return payload(
        *(entry(SLOT + hours(9 * n), humidity, wind) for n in range(slots)),
        **city_fields,
    )


# Consecutive successful and failing runs, as (expected outcome, API response bodies).
RUN_SCENARIOS = [
    ("success", [_make_forecast_payload(slots=6)]),
    ("success", [_make_forecast_payload(wind=-1, population=2000)]),
    ("checks", [_make_forecast_payload(humidity=101, slots=6, population=5)]),
    ("success", [_make_forecast_payload(humidity=81, slots=6, population=3000)]),
    ("volume", [_make_forecast_payload(slots=1, id=2)]),
    ("extract", [_make_forecast_payload(), "{}"]),
    ("transform", [_make_forecast_payload(), {"list": []}]),
    ("row_count", [payload(entry(dt_txt="never"))]),
    ("success", [_make_forecast_payload(humidity=70, uv=1)]),
    ("checks", [_make_forecast_payload(humidity=-1)]),
]
RUNS = [
    Run(f"run:{n}", datetime(2026, 3, 5) + hours(12 * n), date(2026, 3, 4 + n // 2))
    for n in range(len(RUN_SCENARIOS))
]
API_RESPONSES = [
    make_api_response(10 * n + i, body, RUNS[n].run_id, i)
    for n, (_, bodies) in enumerate(RUN_SCENARIOS)
    for i, body in enumerate(bodies)
]


@pytest.fixture
def fetch(spark) -> api.Fetcher:
    return api.recorded(make_df(spark, API_RESPONSES, ANSWER_SCHEMA))


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Record the name of each table written, in write order."""
    table_names, original_replace = [], Table.replace

    def spy_replace(table: Table, *args, **kwargs) -> None:
        original_replace(table, *args, **kwargs)
        table_names.append(table.path.rpartition("/")[2])

    monkeypatch.setattr(Table, "replace", spy_replace)
    return table_names


def _read_published_models(marts: Marts) -> dict:
    """Read each published model in a new session and return its rows, keyed by model name."""
    reader = Marts(marts.spark.newSession(), marts.root)
    return {
        model.name: bag(reader.spark.table(model.view_name))
        for model in reader.expose(SLOT)
    }


def _snapshot_warehouse(warehouse: Warehouse) -> dict:
    stored_dfs = (
        warehouse.raw.rows(),
        warehouse.staging.read(),
        warehouse.landed_payloads.read(),
    )
    return _read_published_models(warehouse.marts) | {
        "stored": list(map(bag, stored_dfs))
    }


def test_successful_runs_publish_and_failed_runs_leave_models_unchanged(
    spark, tmp_path, monkeypatch, writes
):
    schedule = [
        make_run_row(run.run_id, run.run_ts, landing_date=run.landing_date)
        for run in RUNS
    ]
    data_dir = write_dataset(
        tmp_path / "data", api_responses=API_RESPONSES, extract_runs=schedule
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    snapshots = [{}]
    original_run = DailyJob.run

    def run_and_snapshot(job: DailyJob, run: Run) -> str:
        outcome = original_run(job, run)
        snapshots.append(_read_published_models(warehouse.marts))
        assert (snapshots[-1] != snapshots[-2]) == (outcome == "success")
        return outcome

    monkeypatch.setattr(DailyJob, "run", run_and_snapshot)
    outcomes_df = queries.daily_run(spark, data_dir, warehouse.root).select(
        "dag_run_id", "outcome"
    )
    assert bag(outcomes_df) == bag(
        (run.run_id, outcome)
        for run, (outcome, _) in zip(RUNS, RUN_SCENARIOS, strict=True)
    )
    assert [
        writes.count(name)
        for name in ("city_dimension", "city_history", "fact", "daily_summary")
    ] == [4] * 4

    rebuilt_marts = Marts(spark, str(tmp_path / "rebuilt"))
    build_unchecked(
        warehouse.raw.rows().filter("dag_run_id <> 'run:9'"),
        rebuilt_marts,
        RUNS[8].run_ts,
    )
    assert len(snapshots[-1]) == 7 and all(snapshots[-1].values())
    assert snapshots[-1] | {"city_history": None} == _read_published_models(
        rebuilt_marts
    ) | {"city_history": None}

    assert warehouse.raw.rows().filter("main_humidity = 101").count() == 6
    assert bag(
        warehouse.marts.table("fact").read().select("city_id", "main_humidity")
    ) == {(1, 70): 4, (1, 81): 2, (2, 60): 1}
    assert bag(
        warehouse.marts.table("city_history")
        .read()
        .select("city_id", "city_population", "valid_from")
    ) == bag(
        [
            (1, 1000, RUNS[0].run_ts),
            (1, 3000, RUNS[3].run_ts),
            (2, 1000, RUNS[8].run_ts),
        ]
    )
    assert warehouse.landed_payloads.read().filter("dag_run_id = 'run:6'").count() == 2
    assert rows_of(warehouse.field_drift.read().filter("drift = 'unexpected'")) == [
        ("run:8", "city_uv", "unexpected", 4)
    ]


def test_each_step_recovers_from_crash_before_journal_write(
    spark, tmp_path, fetch, monkeypatch
):
    baseline = Warehouse(spark, str(tmp_path / "calm"))
    root = str(tmp_path / "crashing")
    fetched_run_ids = []
    DailyJob(baseline, fetch).run(RUNS[0])
    original_once = Journal.once

    def spy_fetch(run_ids):
        fetched_run_ids.extend(run_ids)
        return fetch(run_ids)

    for attempt, failing_step in enumerate(STEPS):

        def crash_before_journal_write(
            journal, run, step, action, failing_step=failing_step
        ):
            if step.startswith(failing_step):
                action()
                raise InterruptedError
            return original_once(journal, run, step, action)

        retry_run = Run(
            RUNS[0].run_id, RUNS[0].run_ts + hours(attempt), date(2026, 3, 4 + attempt)
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Journal, "once", crash_before_journal_write)
            DailyJob(Warehouse(spark, root), spy_fetch).run(retry_run)
    assert DailyJob(Warehouse(spark, root), spy_fetch).run(RUNS[0]) == "success"
    assert fetched_run_ids == [RUNS[0].run_id]
    assert _snapshot_warehouse(Warehouse(spark, root)) == _snapshot_warehouse(baseline)


def test_run_reads_only_affected_date_partitions(spark, tmp_path, monkeypatch):
    ten_day_payload = payload(
        *(entry(SLOT + hours(24 * n), wind=-1) for n in range(10))
    )
    responses = [
        make_api_response(0, ten_day_payload, "run:0"),
        *(make_api_response(n, payload(entry(humidity=n)), f"run:{n}") for n in (1, 2)),
    ]
    job = DailyJob(
        Warehouse(spark, str(tmp_path)),
        api.recorded(make_df(spark, responses, ANSWER_SCHEMA)),
    )
    assert [job.run(run) for run in RUNS[:2]] == ["success"] * 2
    with recording_reads(monkeypatch) as paths:
        assert job.run(RUNS[2]) == "success"
    assert {path.rpartition("=")[2] for path in paths if "/part=" in path} == {
        "2026-03-10"
    }
    assert len({path for path in paths if "/raw/forecasts/" in path}) == 1
    marts = job.warehouse.marts
    assert (
        marts.read("daily_summary").count(),
        marts.failures("fact_non_negative_wind_speed").count(),
    ) == (10, 9)


def test_retry_refetches_only_failed_locations_and_restart_refetches_none(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    outage_file = tmp_path / "outage"
    bodies = {"steady": json.dumps(payload(id=1)), "shaky": json.dumps(payload(id=2))}

    def fake_request(place: str) -> tuple[int, str | None]:
        with call_log.open("a") as log:
            print(place, file=log)
        return (503, None) if outage_file.read_text() == place else (200, bodies[place])

    def run_job(**options) -> str:
        locations_df = create_small_dataframe(
            spark, enumerate(bodies), "location_id bigint, place string"
        )
        return DailyJob(
            warehouse,
            api.live_fetcher(locations_df, fake_request, connections=1, attempts=1),
        ).run(RUNS[0], **options)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    outage_file.write_text("shaky")
    assert run_job() == "extract"
    failed_locations_df = spark.read.parquet(f"{warehouse.report_dir}/failed_locations")
    assert rows_of(failed_locations_df.select("location_id", "http_status")) == [
        (1, 503)
    ]
    outage_file.write_text("")
    assert [run_job(), run_job(retry=True), run_job(retry=True)] == [
        "extract",
        "success",
        "success",
    ]
    assert sorted(call_log.read_text().split()) == ["shaky", "shaky", "steady"]
    assert bag(warehouse.raw.rows().select("city_id", "dag_run_id")) == bag(
        [(1, "run:0"), (2, "run:0")]
    )


def test_daily_run_skips_files_landed_by_manual_run(spark, tmp_path, fetch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        run_manually(warehouse, RUNS[0], fetch, str(tmp_path / "outputs")).landed_date
        == RUNS[3].landing_date
    )
    DailyJob(warehouse, fetch).run(RUNS[3], stop_after="load")
    assert bag(warehouse.raw.rows().select("dag_run_id")) == {
        ("manual_1772668800",): 6,
        ("run:3",): 6,
    }


def test_each_successful_refresh_writes_its_tables(spark, writes):
    queries.gated_refresh(spark, dataset_dir("sf0.001"))
    report = brute_force_jobs.gated_refresh(dataset_dir("sf0.001"))
    published_steps = [
        step for now, step, _, published_at in report if published_at == now
    ]
    assert writes.count("fact") == published_steps.count("fact") == 2


def test_city_history_is_written_after_each_snapshot(spark, tmp_path, writes):
    rows = [
        make_raw_row(loaded=LOADED + hours(24 * day), city_population=day // 2)
        for day in range(4)
    ]
    assert (
        snapshot_city_history(
            spark, write_dataset(tmp_path, raw_forecasts=rows)
        ).count()
        == 2
    )
    assert len(writes) == 4


def test_manual_run_also_loads_existing_files_in_output_dir(spark, tmp_path, fetch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output_dir = tmp_path / "outputs"
    output_dir.mkdir()
    (output_dir / "output_20260201_060000.csv").write_text(
        make_csv_text([make_raw_row()])
    )
    result = run_manually(warehouse, RUNS[0], fetch, str(output_dir), LOADED)
    assert result == (
        "manual_1772668800",
        "loaded",
        date(2026, 3, 5),
        1,
        "output_20260305_000000_000000.csv",
        2,
        7,
    )
    assert bag(warehouse.raw.rows().select("dag_run_id", "ingested_at")) == {
        ("manual_1772668800", LOADED): 7
    }
    assert bag(warehouse.landing.landed_rows().select("landing_date")) == {
        (date(2026, 3, 5),): 6
    }
    malformed_result = run_manually(warehouse, RUNS[6], fetch, str(output_dir))
    assert malformed_result.failed and malformed_result.payloads_landed == 2


def test_failed_model_blocks_only_downstream_models(spark, tmp_path):
    marts = Marts(spark, str(tmp_path))
    next_load_ts = LOADED + hours(24)
    rows = [make_raw_row(wind_speed=-2.0)]
    first_statuses = refresh(
        make_raw_df(spark, *rows), marts, "run_0309", LOADED + hours(27)
    )
    assert (
        first_statuses["freshness"],
        first_statuses["fact"],
        first_statuses["daily_summary"],
    ) == ("warn", "warn", "pass")
    assert marts.failures("fact_non_negative_wind_speed").count() == 1

    rows.append(make_raw_row(loaded=next_load_ts, city_id=2, weather_id=None))
    second_statuses = refresh(make_raw_df(spark, *rows), marts, "run_0310", SLOT)
    assert (
        second_statuses["city_dimension"],
        second_statuses["fact"],
        second_statuses["daily_summary"],
    ) == ("pass", "error", "skipped")
    marts.expose()
    views = (
        "analytics__city_dimension",
        "analytics__fact",
        "analytics__daily_summary",
        "reports__current_conditions",
    )
    assert [spark.table(view).count() for view in views] == [2, 1, 1, 2]


@pytest.mark.parametrize(
    ("current", "others", "passes"),
    [
        (2, [4, 4, 4], True),
        (1, [4, 4, 4], False),
        (1, [9, 9], True),
        (1, [99] + [2] * 7, True),
    ],
)
def test_volume_gate_fails_only_below_threshold_with_enough_history(
    spark, current, others, passes
):
    loads = [
        [make_raw_row(loaded=LOADED + hours(n), dag_run_id=str(n))] * count
        for n, count in enumerate([*others, current])
    ]
    raw_df = make_raw_df(spark, *sum(loads, []))
    run_id = str(len(others))
    if passes:
        assert (
            gates.enforce_gates(
                count_loads(raw_df), run_id, LOADED + hours(9)
            ).current_count
            == current
        )
    else:
        with pytest.raises(
            QualityGateError, match=f"run {run_id} fails the volume gate"
        ):
            gates.enforce_gates(count_loads(raw_df), run_id, LOADED + hours(9))


def test_freshness_status_changes_just_past_each_threshold(spark):
    raw_df = make_raw_df(spark, make_raw_row())
    microsecond = hours(1e-6 / 3600)
    assert [
        gates.is_stale(raw_df, LOADED + age)
        for age in (-microsecond, hours(26), hours(26) + microsecond)
    ] == [True, False, True]
    ages = (hours(26), hours(26) + microsecond, hours(50))
    gate_results = [
        gates.enforce_gates(count_loads(raw_df), "run_0309", LOADED + age)
        for age in ages
    ]
    assert [result.freshness for result in gate_results] == ["pass", "warn", "warn"]
    with pytest.raises(QualityGateError, match="freshness"):
        gates.enforce_gates(
            count_loads(raw_df), "run_0309", LOADED + hours(50) + microsecond
        )


def test_cli_reports_failure_in_exit_code(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", api_responses=API_RESPONSES)
    root = str(tmp_path / "warehouse")

    def run_cli(command: str, *args: str) -> int:
        return main([command, root, *args, "--now", "2026-03-05 06:00"])

    daily_args = (
        "daily",
        "--recorded",
        f"{data_dir}/api_responses.parquet",
        "--run-id",
    )
    assert [
        run_cli("stale"),
        run_cli(*daily_args, "run:5"),
        run_cli(*daily_args, "run:0", "--stop-after", "land"),
    ] == [1, 1, 0]
    assert [
        run_cli("dry-run", "2026-03-05"),
        run_cli("gates", "--run-id", "run:0"),
        run_cli("load", "2026-03-05"),
    ] == [0, 1, 0]
    assert [
        run_cli("stale"),
        run_cli("refresh", "--run-id", "run:0"),
        run_cli("backfill", data_dir),
    ] == [0, 0, 1]
    assert [
        run_cli("replay", "2026-03-05"),
        run_cli("load", "2026-03-05"),
        run_cli("build", "--full-refresh"),
    ] == [0, 0, 0]
    assert bag(Warehouse(spark, root).raw.rows().select("dag_run_id")) == {
        ("run:0",): 6,
        ("replay",): 6,
    }
    assert run_cli("sql", "SELECT * FROM raw__load_history") == 0
    session = spark.newSession()
    Warehouse(session, root).expose(SLOT)
    assert [session.table(model.view_name).count() for model in MODELS] == [
        6,
        6,
        1,
        1,
        6,
        3,
        1,
    ]
    assert (
        main(
            [
                "query",
                "validate_payloads",
                data_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(API_RESPONSES)
