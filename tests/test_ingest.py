"""Tests for payload validation and the strict and backfill loaders, using the local filesystem."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from slotcast.errors import DataError, PayloadError
from slotcast.ingest import payloads
from slotcast.ingest.backfill import backfill, load_one_file
from slotcast.ingest.raw_store import RawStore
from slotcast.ingest.strict_load import LoadResult, load_date, load_dates
from slotcast.schema import ANSWER_SCHEMA, FLAT_TYPES, RAW_TYPES
from slotcast.sources.json_files import with_document
from slotcast.sources.landing import LandingZone, list_files
from slotcast.sources.tables import BatchTable
from tests.builders import (
    LOADED,
    make_api_response,
    make_csv_text,
    entry,
    make_files_df,
    make_df,
    make_landed_file,
    payload,
    make_raw_df,
    make_raw_row,
)
from tests.support import bag, plan_of, rows_of

DAY = "2026-03-09"
NOW = datetime(2026, 3, 22, 8)
TWO_ROW_CSV = make_csv_text([make_raw_row(city_id=1), make_raw_row(city_id=2)])


def _make_documents_df(spark, *bodies):
    return with_document(
        make_df(
            spark,
            [make_api_response(n, body) for n, body in enumerate(bodies)],
            ANSWER_SCHEMA,
        ),
        "body",
    )


def test_strict_validation_reports_first_invalid_payload(spark):
    payloads.require_valid(_make_documents_df(spark, payload()), "response_id")
    with pytest.raises(PayloadError, match="response_id 1 .*bad_city"):
        payloads.require_valid(
            _make_documents_df(spark, payload(), {"list": [1]}, "[]"), "response_id"
        )
    with pytest.raises(PayloadError, match="no payloads"):
        payloads.require_valid(_make_documents_df(spark), "response_id")


def test_flatten_has_fixed_schema_and_preserves_large_integers(spark):
    minimal_payload = {"list": [{"dt_txt": "2026-03-10 12:00:00"}], "city": {}}
    large_int_payload = payload(
        entry(dt="9007199254740993.0", visibility=2**63), id=2**63 - 1
    )
    flat_df = payloads.flatten(
        _make_documents_df(spark, minimal_payload, large_int_payload), []
    )
    assert flat_df.dtypes[1:] == list(FLAT_TYPES.items())
    assert bag(flat_df.select("city_id", "dt", "visibility")) == bag(
        [(None, None, None), (2**63 - 1, 9007199254740993, None)]
    )


def test_resolves_columns_by_flattened_name_regardless_of_nesting(spark):
    mixed_entry = {
        "main_temp": 61.5,
        "rain_3h": 2.0,
        "main": {"feels": {"like": 3}, "temp": {"min": 1}},
        "Pop": 1,
    }
    mixed_entry |= {
        "dt": {"txt": "2026-03-10 12:00:00"},
        "sys": {"pod": {"deeper": "d"}},
        "weather": [{"main": "{x}"}],
    }
    documents_df = _make_documents_df(
        spark, {"list": [mixed_entry], "city": {"coord_lat": 4.5}}
    )
    flat_row = payloads.flatten(documents_df, []).drop("entry_no").first().asDict()
    assert {name: value for name, value in flat_row.items() if value is not None} == {
        "dt_txt": "2026-03-10 12:00:00",
        "main_temp": 61.5,
        "main_feels_like": 3,
        "main_temp_min": 1,
        "rain_3h": 2,
        "city_coord_lat": 4.5,
        "weather_main": "{x}",
    }
    missing_df = (
        payloads.field_drift(documents_df, "dag_run_id")
        .filter("drift = 'missing'")
        .select("field")
    )
    assert bag(missing_df) == bag(
        (name,) for name, value in flat_row.items() if value is None
    )


@pytest.fixture
def store(spark, tmp_path) -> RawStore:
    return RawStore(spark, str(tmp_path / "raw"))


@pytest.mark.parametrize(
    "day", ["2026-13-45", "2026-03-09; x", "20260309", "2026-W11-1", ""]
)
def test_rejects_invalid_date_before_reading(day):
    with pytest.raises(ValueError):
        load_date(None, None, day, NOW)


def test_file_loads_once_unless_modified_or_forced(spark, tmp_path, store):
    file = tmp_path / f"dt={DAY}" / "any name.csv"
    file.parent.mkdir()
    file.write_text(TWO_ROW_CSV)

    def load(**options) -> int:
        return load_date(
            list_files(spark, str(file.parent)), store, DAY, NOW, **options
        ).rows_loaded

    assert [load(run_id="first"), load(), load(force=True)] == [2, 0, 2]
    file.write_text(make_csv_text([make_raw_row()]))
    assert [load(), load()] == [1, 0]
    assert bag(store.rows().select("ingested_at")) == {(LOADED,): 5}
    assert bag(
        store.history().select("dag_run_id", "status", "rows_loaded", "loaded_at")
    ) == bag(
        [
            ("first", "LOADED", 2, NOW),
            (None, "LOADED", 2, NOW),
            (None, "LOADED", 1, NOW),
        ]
    )


def test_multipart_output_counts_as_one_file(spark, tmp_path, store):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    df = make_raw_df(spark, make_raw_row()).withColumn(
        "city_id", explode(sequence(lit(1), lit(45_000)))
    )
    landing.land_rows(
        df.repartition(3), lit(DAY).cast("date"), col("source_file_name"), lit("only")
    )
    assert load_date(landing.flat_files(), store, DAY, NOW) == LoadResult(
        date(2026, 3, 9), "loaded", 1, 0, 1, 45_000
    )
    assert rows_of(store.history().select("rows_loaded")) == [(45_000,)]
    assert store.rows().select("city_id").distinct().count() == 45_000


def test_invalid_file_blocks_only_its_date_partition_until_fixed(spark, store):
    valid_file = make_landed_file("a.csv", TWO_ROW_CSV)
    other_date_file = make_landed_file("a.csv", TWO_ROW_CSV, "2026-03-10")
    assert load_dates(
        make_files_df(
            spark, valid_file, other_date_file, make_landed_file("b.csv", "dt\n11d\n")
        ),
        store,
        NOW,
    ) == [
        LoadResult(date(2026, 3, 9), "aborted", 2, 1),
        LoadResult(date(2026, 3, 10), "loaded", 1, 0, 1, 2),
    ]
    assert bag(store.history().select("status", "errors_seen")) == bag(
        [("LOADED", 0), ("LOAD_SKIPPED", 0), ("LOAD_FAILED", 1)]
    )
    retry_results = load_dates(
        make_files_df(
            spark,
            valid_file,
            other_date_file,
            make_landed_file("b.csv", "dt\n11\n", etag="b"),
        ),
        store,
        NOW,
    )
    assert [(result.status, result.rows_loaded) for result in retry_results] == [
        ("loaded", 3),
        ("nothing_new", 0),
    ]
    assert store.rows().count() == 5


def test_retry_after_crash_between_history_and_data_writes_loads_exactly_once(
    spark, store, monkeypatch
):
    files_df = make_files_df(spark, make_landed_file("a.csv", TWO_ROW_CSV))
    original_append = BatchTable.append

    def fail_on_forecasts_append(table: BatchTable, *args) -> None:
        return (
            1 / 0
            if table.path.endswith("/forecasts")
            else original_append(table, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "append", fail_on_forecasts_append)
        load_dates(files_df, store, NOW)
    assert (store.rows().count(), store.history().count()) == (0, 0)
    load_dates(files_df, store, NOW)
    assert (store.rows().count(), store.history().count()) == (2, 1)


def test_load_one_file_conforms_schema_adds_lineage_and_skips_reload(spark, tmp_path):
    raw_store = RawStore(spark, str(tmp_path / "raw"))
    path = tmp_path / "output_20260201_060000.csv"
    with pytest.raises(FileNotFoundError):
        load_one_file(spark, str(path), raw_store, NOW)
    path.write_text(
        "dt,visibility,uv_index,ingested_at\n5,10000.0,3,2020-01-01 00:00:00\n6\n"
    )
    report = load_one_file(spark, str(path), raw_store, NOW, run_id="")
    assert (
        report.status,
        report.rows_loaded,
        report.dropped_columns,
        len(report.missing_columns),
    ) == ("loaded", 2, ["uv_index"], 32)
    lineage = (path.name, datetime(2026, 2, 1, 6), NOW, None)
    assert bag((*row[:2], *row[-4:]) for row in rows_of(raw_store.rows())) == bag(
        [(5, 10000, *lineage), (6, None, *lineage)]
    )
    assert load_one_file(spark, str(path), raw_store, NOW).status == "skipped"
    assert (
        load_one_file(
            spark, str(path), raw_store, NOW, skip_if_loaded=False
        ).rows_loaded
        == 2
    )


def test_backfill_reports_failures_and_conforms_to_target_schema(spark, tmp_path):
    column_types = {
        name: data_type
        for name, data_type in RAW_TYPES.items()
        if name != "main_dew_point"
    }
    raw_store = RawStore(spark, str(tmp_path / "raw"), column_types)
    input_dir = tmp_path / "files"
    raw_store.record_load(make_raw_df(spark, make_raw_row()).drop("main_dew_point"))
    input_dir.mkdir()
    (input_dir / "notes.txt").write_text("not a forecast")
    with pytest.raises(FileNotFoundError):
        backfill(list_files(spark, str(input_dir)), raw_store, NOW)
    for name, content in {
        "20260201_060000": TWO_ROW_CSV,
        "20260202_060000": 'dt\n"',
        "20260203_060000": "dt\n1,2",
        "x": TWO_ROW_CSV,
    }.items():
        (input_dir / f"output_{name}.csv").write_text(content)
    assert [
        row.reason
        for row in backfill(list_files(spark, str(input_dir)), raw_store, NOW)
        .orderBy("path")
        .collect()
    ] == [
        None,
        "unreadable",
        "surplus_fields",
        "bad_name",
    ]
    assert (
        raw_store.rows().count() == 3
        and "main_dew_point" not in raw_store.rows().columns
    )
    with pytest.raises(DataError, match="bad_name"):
        load_one_file(spark, str(input_dir / "output_x.csv"), raw_store, NOW)


def test_add_columns_is_idempotent_and_preserves_types(spark, store):
    store.record_load(make_raw_df(spark, make_raw_row()))
    for _ in range(2):
        store.add_columns({"uv_index": "bigint"})
    for invalid_columns in (
        {"uv_index": "string"},
        {"POP": "double"},
        {"a b": "string"},
        {"flag": "boolean"},
    ):
        with pytest.raises(ValueError):
            store.add_columns(invalid_columns)
    load_dates(
        make_files_df(spark, make_landed_file("a.csv", "UV_index\n7\n")), store, NOW
    )
    reloaded_df = RawStore(spark, store.path).rows()
    assert reloaded_df.columns == [*RAW_TYPES, "uv_index"] and bag(
        reloaded_df.select("uv_index")
    ) == bag([(None,), (7,)])


def test_counts_flatten_losses_for_number_like_values_without_copying_entries(spark):
    # Synthetic malformed values.
    entries = [
        entry(),
        *(entry(visibility=value) for value in ("1,2", "", "1-2", 10**19, 2.5)),
    ]
    losses_df = payloads.count_flatten_losses(
        _make_documents_df(spark, payload(*entries)), "dag_run_id"
    )
    assert "ArrayType(VariantType" not in plan_of(losses_df)
    assert bag(losses_df) == bag(
        [("run", "visibility", "nulled", 4), ("run", "visibility", "rounded", 1)]
    )


def test_counts_schema_drift_at_any_depth_without_sort_aggregate(spark):
    nested_entries = [
        entry(a={"b": {"c": {"d": {"e": n}, "f": [n]}}, "g": {}}) for n in range(2)
    ]
    body = payload(
        *nested_entries,
        entry(a=None),
        '{"quoted": 1}',
        entry(weather=[{"x": {"y": 1}}, {"z": 1}]),
    )
    drift_df = payloads.field_drift(_make_documents_df(spark, body), "dag_run_id")
    assert "SortAggregate" not in plan_of(drift_df)
    unexpected_df = drift_df.filter("drift = 'unexpected'").select("field", "entries")
    assert dict(rows_of(unexpected_df)) == {
        "a_b_c_d_e": 2,
        "a_b_c_f": 2,
        "a": 1,
        "weather_x_y": 1,
    }
