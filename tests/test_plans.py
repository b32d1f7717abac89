"""Test the physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from slotcast.analytics.queries import precipitation_spells
from slotcast.ingest import answers, payloads
from slotcast.models import queries
from slotcast.quality.queries import check_temp_bounds, overlap_profile
from slotcast.quality.repairs import deduplicate_raw
from slotcast.schema import ANSWER_SCHEMA
from slotcast.session import materialize
from slotcast.sources import api, csv_files, csv_pieces
from slotcast.sources.dataset import read_table
from slotcast.sources.json_files import with_document
from slotcast.sources.landing import list_files
from slotcast.sources.tables import BatchTable
from tests import builders
from tests.support import dataset_dir, plan_of


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def _lines(plan: str, prefix: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


def _count_nonempty_partitions(df: DataFrame) -> int:
    return len(
        set(df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist())
    )


def test_staging_applies_window_group_limit_before_single_shuffle(spark):
    plan = plan_of(queries.enrich_forecasts(spark, dataset_dir("sf0.001")))
    assert (
        _count_operators(plan, "Exchange"),
        _count_operators(plan, "WindowGroupLimit"),
    ) == (1, 2)


def test_counting_ties_does_not_reshuffle_wide_rows(spark):
    plan = plan_of(queries.latest_forecast(spark, dataset_dir("sf0.001")))
    assert len(re.findall(r"\) Exchange\nInput .*weather_description", plan)) == 1


def test_unused_columns_are_pruned_from_scan(spark):
    read_schema = _lines(
        plan_of(check_temp_bounds(spark, dataset_dir("sf0.001"))), "ReadSchema"
    )
    assert (
        "main_temp_max" in read_schema
        and "main_pressure" not in read_schema
        and "weather_description" not in read_schema
    )


def test_ingestion_watermark_filter_is_pushed_down(spark):
    pushed_filters = _lines(
        plan_of(queries.incremental_slice(spark, dataset_dir("sf0.001"))),
        "PushedFilters",
    )
    assert "GreaterThanOrEqual(ingested_at" in pushed_filters


def test_current_conditions_pushes_down_forecast_time_filter(spark):
    result_df = queries.current_conditions(spark, dataset_dir("sf0.001"))
    assert "GreaterThanOrEqual(dt," in _lines(plan_of(result_df), "PushedFilters")


def test_windows_are_not_partitioned_by_city_alone(spark):
    assert not re.search(
        r"hashpartitioning\(city_id#\d+L, \d+\)",
        plan_of(precipitation_spells(spark, dataset_dir("sf0.001"))),
    )


def test_payload_is_parsed_once_and_not_shuffled(spark):
    responses_df = with_document(
        read_table(spark, dataset_dir("sf0.001"), "api_responses"), "body"
    )
    plan = plan_of(
        payloads.flatten(responses_df, []).filter("main_temp > 0 AND city_id > 0")
    )
    assert (plan.count("parseJson"), _count_operators(plan, "Exchange")) == (1, 0)


def test_latest_responses_are_selected_without_shuffling_bodies(spark, tmp_path):
    responses_df = read_table(spark, dataset_dir("sf0.001"), "api_responses")
    run_ids = [
        run_id for (run_id,) in responses_df.select("dag_run_id").distinct().collect()
    ]
    table = BatchTable(spark, str(tmp_path), answers.STORED_RESPONSE_SCHEMA)
    plan = plan_of(
        answers.get_latest_responses(
            answers.fetch_attempt_if_missing(table, api.recorded(responses_df), run_ids)
        )
    )
    assert "LeftAnti" in plan and not re.search(
        r"Exchange\nInput .*(body|document)#", plan
    )


def test_csv_file_is_parsed_once_and_only_validation_results_are_shuffled(spark):
    parsed_df = csv_files.parse_by_name(
        read_table(spark, dataset_dir("sf0.001"), "csv_files")
    )
    rejected_df = csv_files.bad_files(parsed_df)
    output_dfs = [
        csv_files.valid_records(parsed_df, materialize(rejected_df, "refused")),
        csv_files.list_problems(parsed_df),
        rejected_df,
    ]
    for plan, expected_shuffles in zip(map(plan_of, output_dfs), (0, 0, 1)):
        assert (
            plan.count("regexp_extract_all(content"),
            plan.count("field_count"),
        ) == (1, 1)
        assert _count_operators(
            plan, "Exchange"
        ) == expected_shuffles and not re.search(
            r"Exchange\nInput .*(content|records)#", plan
        )


@pytest.mark.parametrize("fetcher", [api.recorded, api.recorded_by_attempt])
def test_single_run_responses_are_partitioned_across_all_cores(spark, fetcher):
    cores = spark.sparkContext.defaultParallelism
    responses_df = builders.make_df(
        spark,
        [builders.make_api_response(n, "{}") for n in range(50 * cores)],
        ANSWER_SCHEMA,
    )
    assert (
        _count_nonempty_partitions(fetcher(responses_df.coalesce(1))(["run"])) == cores
    )


def test_record_aligned_csv_blocks_are_distributed_without_reassembly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "LINES_PER_BLOCK", 2)
    cores = spark.sparkContext.defaultParallelism
    rows = [
        builders.make_raw_row(city_id=n, city_name="Testholm, North")
        for n in range(50 * cores)
    ]
    (tmp_path / "output.csv").write_text(builders.make_csv_text(rows))
    chunks_df = csv_pieces.split_into_pieces(list_files(spark, str(tmp_path)))
    assert (
        _count_operators(plan_of(chunks_df), "Union") == 0
        and _count_nonempty_partitions(chunks_df) > cores / 2
    )


def test_overlap_profile_shuffles_wide_rows_once(spark, awkward_dir):
    plan = plan_of(overlap_profile(spark, awkward_dir))
    assert len(re.findall(r"\) Exchange\nInput .*weather_description", plan)) == 1


def test_deduplicate_raw_sorts_only_after_single_shuffle(spark, awkward_dir):
    plan = plan_of(deduplicate_raw(read_table(spark, awkward_dir, "raw_forecasts")))
    assert _count_operators(plan, "Exchange") == 1 and plan.index(
        ") Exchange"
    ) < plan.index(") Sort")


def test_response_is_stored_without_variant_shredding(spark, tmp_path):
    session = spark.newSession()
    responses_df = builders.make_df(
        session, [builders.make_api_response(1, builders.payload())], ANSWER_SCHEMA
    )
    answers.fetch_attempt_if_missing(
        BatchTable(session, str(tmp_path), answers.STORED_RESPONSE_SCHEMA),
        api.recorded(responses_df),
        ["run"],
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert b"typed_value" not in parquet_file.read_bytes()
