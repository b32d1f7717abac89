"""Tests for table storage, the landing zone, and API and database sources."""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    spark_partition_id,
    to_json,
    when,
)

from slotcast.functions import names
from slotcast.schema import RAW_COLUMNS
from slotcast.session import materialize, scratch_folder, create_small_dataframe
from slotcast.sources import api, csv_files, csv_pieces
from slotcast.sources.json_files import (
    allow_duplicate_keys,
    load_documents,
    with_document,
)
from slotcast.sources.landing import LandingZone, list_files
from slotcast.sources.tables import (
    DEFAULT_DAY_PARTITION,
    BatchTable,
    Table,
    day_partition_name,
)
from tests import brute_force, builders
from tests.builders import (
    EDGE_CASE_STRINGS,
    LOADED,
    make_csv_text,
    make_files_df,
    make_landed_file,
    payload,
    make_raw_df,
    make_raw_row,
)
from tests.support import bag, plan_of, rows_of


def _inject_task_failure(df):
    return df.filter(assert_true(spark_partition_id() == 0, "a task failed").isNull())


def _parse_valid_records(files_df, **options):
    parsed_df = materialize(csv_files.parse_by_name(files_df, **options), "parsed")
    return csv_files.valid_records(parsed_df, csv_files.bad_files(parsed_df))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    batch_table = BatchTable(spark, str(tmp_path / "batches"))
    for write in (table.replace, batch_table.append):
        write(spark.range(3))
        with pytest.raises(Exception, match="a task failed"):
            write(_inject_task_failure(spark.range(0, 100, 1, 4)))
    assert bag(table.read()) == bag(batch_table.read()) == bag([(0,), (1,), (2,)])


def test_reads_are_snapshot_isolated_and_pointer_resolves_to_latest_version(
    spark, tmp_path
):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    writer.replace(spark.range(3))
    snapshot_df = reader.read()
    writer.replace(snapshot_df.filter("id > 0"))
    assert (snapshot_df.count(), reader.read().count()) == (3, 2)
    pointer = json.loads(max(tmp_path.glob("_current/*.json")).read_text())
    assert (
        spark.read.parquet(
            *(str(tmp_path / folder) for folder in pointer["folders"].values())
        ).count()
        == 2
    )


def test_batch_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    for batch_name in ("a", "a", "b/*:"):
        table.append(spark.range(2), batch_name)
    table.append_each(
        spark.range(3), ["a", "c", "d"], when(col("id") == 0, "c").otherwise("a")
    )
    assert table.names() == {"a", "b/*:", "c", "d"}
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 5
    assert table.read(["b/*:", "d"]).count() == 2


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), part=day_partition_name(col("time")))
    first_ts = datetime(2026, 3, 1, 5)
    second_ts = datetime(2026, 3, 2, 5)
    table.replace(
        create_small_dataframe(
            spark, [(first_ts,), (second_ts,), (None,)], "time timestamp_ntz"
        )
    )
    untouched_files = table.read(["2026-03-01"]).inputFiles()
    table.replace(
        create_small_dataframe(
            spark, [(second_ts, 1)], "time timestamp_ntz, added int"
        ),
        ["2026-03-02", DEFAULT_DAY_PARTITION],
    )
    assert bag(table.read()) == bag([(first_ts, None), (second_ts, 1)])
    assert set(untouched_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="2026-03-01"):
        table.replace(table.read(), ["2026-03-02"])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert scratch_folder(spark, "a").startswith(checkpoint_dir) and scratch_folder(
        spark, "a"
    ) != scratch_folder(spark, "a")


def _land(landing: LandingZone, df) -> None:
    landing.land_rows(
        df, lit("2026-03-08").cast("date"), col("source_file_name"), lit("only")
    )


def test_landed_csv_round_trips_with_both_readers(spark, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS[4:],
        " padded ",
        "\r",
        "end\r",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#",
        "\x00",
        "a\u2028b",
        "\ufeff",
        "\x85",
    ]
    numbers = [1e-7, 1.2345678901234567e22, -0.1, 5e-324]
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(city_name=s, dag_run_id=s) for s in strings),
        *(make_raw_row(pop=n, dt=2**63 - 1) for n in numbers),
    )
    landing = LandingZone(spark, str(tmp_path))
    _land(landing, raw_df)
    _land(landing, raw_df)
    assert bag(landing.landed_rows()) == bag(
        (date(2026, 3, 8), *row) for row in rows_of(raw_df)
    )
    files_df = landing.flat_files([date(2026, 3, 8)])
    assert bag(_parse_valid_records(files_df).drop("path")) == bag(raw_df)
    assert rows_of(files_df.select(names.file_name("path"))) == [
        ("output_20260309_060000_000000.csv",)
    ]


def test_failed_landing_write_leaves_no_visible_files(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    with pytest.raises(Exception, match="a task failed"):
        _land(
            landing,
            _inject_task_failure(
                make_raw_df(
                    spark, *(make_raw_row(city_id=n) for n in range(40))
                ).repartition(4, "city_id")
            ),
        )
    assert landing.flat_files().count() == 0


def test_rejects_unknown_file_kind():
    with pytest.raises(ValueError, match="cooked"):
        names.kind_folder("cooked")


def test_null_tokens_can_be_preserved_per_column(spark):
    files_df = make_files_df(
        spark,
        make_landed_file(
            "a.csv",
            make_csv_text(
                [make_raw_row(city_country="NA", city_name="NA", wind_deg=-999)]
            ),
        ),
    )
    valid_df = _parse_valid_records(files_df, keep_tokens_in=["city_country"])
    assert rows_of(valid_df.select("city_country", "city_name", "wind_deg")) == [
        ("NA", None, None)
    ]


def test_long_quoted_files_are_not_truncated(spark):
    long_text = 'a "long",\n' * 20_000
    content = make_csv_text(
        [make_raw_row(city_name=long_text)] + [make_raw_row(city_name="a,b")] * 3000
    )
    valid_df = _parse_valid_records(
        make_files_df(spark, make_landed_file("a.csv", content))
    )
    assert bag(valid_df.select("city_name")) == {(long_text,): 1, ("a,b",): 3000}


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_split_parsing_matches_whole_file_rows_and_errors(
    spark, tmp_path, monkeypatch, lines_per_block
):
    rng = random.Random(0)
    base_csv = 'city_name,"a\nb",dt\r\n"x\n\n""y""\n",,1\nz,"\n",2\r\n\n"\n","\n",3\n'
    contents = [
        file["content"] for file in builders.make_edge_case_csv_files()[:20]
    ] + ["city_name\nx\r", "\ufeffdt\n1\r"]
    contents += [
        builders.mutate_text(base_csv, ['"', '""', "\n", "\r", ",", "\ufeff"], rng)
        for _ in range(150)
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index} [x].csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_pieces, "LINES_PER_BLOCK", lines_per_block)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)

    def collect_with_file_index(df) -> dict:
        return bag(
            (int(Path(path).name.split()[0]), *rest) for path, *rest in rows_of(df)
        )

    parsed_df = materialize(
        csv_files.parse_by_name(list_files(session, str(tmp_path))), "parsed"
    )
    expected = list(
        enumerate(
            brute_force.read_csv_strict(content, by_name=True) for content in contents
        )
    )
    valid_df = csv_files.valid_records(parsed_df, csv_files.bad_files(parsed_df))
    assert collect_with_file_index(valid_df) == bag(
        (file_index, *row) for file_index, (rows, _) in expected for row in rows
    )
    expected_errors = bag(
        (file_index, *error) for file_index, (_, errors) in expected for error in errors
    )
    assert (
        collect_with_file_index(csv_files.list_problems(parsed_df)) == expected_errors
    )


def test_large_file_is_parsed_by_multiple_tasks_in_bounded_chunks(spark, tmp_path):
    rng = random.Random(0)
    records = (f'{i},"two\nlines {rng.getrandbits(200):x}"\n' for i in range(150_000))
    (tmp_path / "large.csv").write_text("dt,city_name\n" + "".join(records))
    parsed_df = csv_files.parse_by_name(list_files(spark, str(tmp_path)))
    partition_ids, chunk_sizes, error_counts = zip(
        *rows_of(
            parsed_df.select(
                spark_partition_id(), F.size("records"), F.size("problems")
            )
        )
    )
    assert (
        len(
            {
                partition_id
                for partition_id, size in zip(partition_ids, chunk_sizes)
                if size > 1
            }
        )
        > 1
    )
    assert (sum(chunk_sizes), sum(error_counts)) == (150_000, 0) and max(
        chunk_sizes
    ) <= csv_pieces.LINES_PER_BLOCK


def test_load_documents_stores_full_payload_and_reports_invalid_files(spark, tmp_path):
    document = payload(unknown={"deep": [1, None, "x"]})
    files_df = create_small_dataframe(
        spark,
        [("good", json.dumps([document], indent=1)), ("cut", "[{")],
        "path string, content string",
    )
    documents_table = BatchTable(spark, str(tmp_path))
    invalid_df = load_documents(files_df, documents_table, LOADED)
    assert [
        json.loads(text)
        for (text,) in rows_of(documents_table.read().select(to_json("payload")))
    ] == [document]
    assert rows_of(invalid_df) == [("cut", LOADED)]


def test_duplicate_json_keys_keep_last_value(spark):
    allow_duplicate_keys(spark)
    documents_df = with_document(
        create_small_dataframe(spark, [('{"a": 1, "a": 2}',)], "body string"), "body"
    )
    assert documents_df.select(to_json("document")).first()[0] == '{"a":2}'


def test_live_fetcher_retries_until_valid_response_or_max_attempts(spark, tmp_path):
    # Fake API that returns each location's scripted responses in order.
    scripted_responses = {
        "fine": [(200, "[1]")],
        "flaky": [(None, None), (200, "{}"), (200, "[2]")],
        "down": [(503, "busy")] * 5,
    }

    def fake_request(place: str):
        with Path(tmp_path, place).open("a") as call_log:
            call_log.write(".")
            return scripted_responses[place][call_log.tell() - 1]

    locations_df = create_small_dataframe(
        spark, enumerate(scripted_responses), "location_id bigint, place string"
    )
    responses_df = api.live_fetcher(locations_df, fake_request, connections=2, pause=0)(
        ["run"]
    )
    assert bag(
        responses_df.select("location_id", "attempt", "http_status", "body")
    ) == bag(
        [
            (0, 1, 200, "[1]"),
            (1, 1, None, None),
            (1, 2, 200, "{}"),
            (1, 3, 200, "[2]"),
            *((2, n, 503, "busy") for n in (1, 2, 3)),
        ]
    )


def test_http_get_url_encodes_place_and_returns_none_on_failure(tmp_path):
    (tmp_path / "New Town,XA.json").write_text("[1]")
    request = api.http_get(f"{tmp_path.as_uri()}/{{place}}.json")
    assert (request("New Town,XA"), request("Nowhere")) == ((200, "[1]"), (None, None))


def test_from_csv_fast_path_matches_parsing_with_reordered_columns(spark):
    # Synthetic boundary values just inside and outside each standard format.
    numbers = [
        "-999",
        "-9990",
        "-999.0",
        "-0",
        "007",
        "1.50",
        "1.",
        "11d",
        "NaN",
        "Inf",
        " 1",
        "9" * 18,
        "9" * 19,
    ]
    timestamps = [
        "2026-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2026-04-31 00:00:00",
        "2026-03-08 02:30:00.5",
    ]
    timestamps += [
        "1582-10-10 00:00:00",
        "2026-01-01 24:00:00",
        "2026-12-31 23:59:60",
        "2026-12-31 23:59:59.1234567",
    ]
    values = [
        *numbers,
        *timestamps,
        *EDGE_CASE_STRINGS,
        "NA",
        "NAN",
        "  ",
        " a ",
        "#",
        "\\",
        "\\N",
        "null",
        "\uffff",
    ]
    columns = ("dt", "pop", "city_name", "ingested_at", "dag_run_id")
    rows = [make_raw_row(**{column: value}) for column in columns for value in values]
    codepoint_starts = (*range(0, 0xD800, 64), *range(0xE000, 0x10100, 64))
    rows += [
        make_raw_row(city_name="".join(map(chr, range(start, start + 64))))
        for start in codepoint_starts
    ]

    def parse_csv(column_order):
        return csv_files.parse_by_name(
            make_files_df(
                spark, make_landed_file("output.csv", make_csv_text(rows, column_order))
            )
        )

    standard_df = parse_csv(RAW_COLUMNS)
    reversed_df = parse_csv(RAW_COLUMNS[::-1])
    assert "from_csv" in plan_of(standard_df)
    assert rows_of(standard_df.select("records", "problems")) == rows_of(
        reversed_df.select("records", "problems")
    )
