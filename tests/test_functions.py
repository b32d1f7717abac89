"""Tests for column expressions, using hand-picked edge cases and fuzzed text."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, parse_json, transform, when

from slotcast.functions import (
    csv_text,
    json_values,
    labels,
    measures,
    names,
    parsing,
    times,
)
from slotcast.session import create_small_dataframe
from tests import brute_force
from tests.builders import mutate_text
from tests.support import rows_of

VALUE_COLUMN = "value"


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )
    return [result for (result,) in rows_of(df.select(expression))]


def make_fuzzed_texts(seed_texts: list[str], fragments: list[str]) -> list[str]:
    rng = random.Random(17)
    return [mutate_text(rng.choice(seed_texts), fragments, rng) for _ in range(3000)]


def test_fuzzed_csv_splitting_matches_reference_parser(spark):
    fragments = ['"', '""', ",", "\n", "\r", "\r\n", " ", "", "\N{BYTE ORDER MARK}"]
    texts = make_fuzzed_texts(
        ['a,"b ""c"""\r\n"1,\n2",\n', "a\n\nb", '""', ""], fragments
    )
    records = transform(
        csv_text.split_records(col(VALUE_COLUMN)), csv_text.split_fields
    )
    assert evaluate(spark, records, texts) == [
        brute_force.parse_csv(text) for text in texts
    ]


def test_fuzzed_json_validation_matches_stdlib(spark):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    fragments = [*"\"',:[]{}\\ \n\t0.e-+x/", "", ",1", "]1"]
    texts = make_fuzzed_texts(
        ['{"a": [1, -0.5e3, "x\\n"], "b": {}}', "[]", "10", '"s"', "null"], fragments
    )
    parsed = json_values.parse_document(col(VALUE_COLUMN))
    assert evaluate(spark, parsed.isNotNull(), texts) == list(map(is_valid, texts))


@pytest.mark.parametrize(
    ("kind", "whole_only"), [("double", False), ("bigint", False), ("bigint", True)]
)
def test_fuzzed_number_parsing_matches_exact_arithmetic(spark, kind, whole_only):
    seed_texts = [
        "12",
        "-2.5",
        "3.50",
        "1e2",
        "15e-1",
        "9223372036854775807",
        "-9223372036854775808.5",
        "1e-999999999",
    ]
    texts = make_fuzzed_texts(
        seed_texts, [*"05.eE+- \t\ndfx,_", "", "\N{ARABIC-INDIC DIGIT ONE}"]
    )
    expected = [brute_force.parse_value(text, kind, whole_only) for text in texts]
    assert (
        evaluate(spark, parsing.parse_as(col(VALUE_COLUMN), kind, whole_only), texts)
        == expected
    )


def test_rejects_malformed_timestamps(spark):
    texts = make_fuzzed_texts(
        ["2026-03-08 02:30:00", "2024-02-29 23:59:59.12345"], [*"0369 T:.-Z\n", ""]
    )
    expected = [brute_force.parse_value(text, "timestamp_ntz") for text in texts]
    assert evaluate(spark, parsing.parse_time(col(VALUE_COLUMN)), texts) == expected


def test_finds_json_leaf_names_at_any_depth(spark):
    nested_json = '{"a":' * 40 + '{"b": [], "c": {}, "d": null}' + "}" * 40
    leaves = json_values.leaf_names(parse_json(VALUE_COLUMN), "top_")
    assert evaluate(spark, leaves, [nested_json, "[1]"]) == [
        ["top_" + "a_" * 40 + leaf for leaf in "bd"],
        [],
    ]


def test_run_timestamp_round_trips_through_file_names(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30), datetime(2026, 12, 31, 23, 59, 59, 120)]
    csv_name = names.build_output_name(col(VALUE_COLUMN))
    json_name = names.build_payload_name(lit(None), col(VALUE_COLUMN))
    assert (
        evaluate(
            spark, names.parse_output_timestamp(csv_name), timestamps, "timestamp_ntz"
        )
        == timestamps
    )
    assert (
        evaluate(
            spark, names.parse_payload_timestamp(json_name), timestamps, "timestamp_ntz"
        )
        == timestamps
    )
    key = names.object_key("raw", lit("2026-03-07"), json_name)
    assert evaluate(spark, key, timestamps[:1], "timestamp_ntz") == [
        "weather/raw/dt=2026-03-07/unknown_20260308_023000_000000.json"
    ]


def test_landing_date_requires_valid_date_partition_as_parent_directory(spark):
    paths = [
        "dt=2026-03-01/a",
        "x/dt=2026-03-01/y/a",
        "xdt=2026-03-01/a",
        "dt=2026-02-30/a",
        "dt=2026-3-1/a",
    ]
    assert evaluate(spark, names.landing_date(col(VALUE_COLUMN)), paths) == [
        date(2026, 3, 1),
        None,
        None,
        None,
        None,
    ]


def test_boundary_value_falls_in_upper_band(spark):
    bands = labels.Bands(((0, "low"), (10, "middle")), "high")
    values = [-0.01, 0.0, 9.99, 10.0, None]
    assert evaluate(spark, bands.label(col(VALUE_COLUMN)), values, "double") == [
        "low",
        "middle",
        "middle",
        "high",
        "high",
    ]
    assert evaluate(
        spark, bands.label(col(VALUE_COLUMN), if_null="unknown"), [None], "double"
    ) == ["unknown"]


def test_mean_just_below_midpoint_rounds_down(spark):
    df = spark.range(20_001).select(
        when(col("id") == 0, 100).otherwise(0).cast("decimal(18,2)").alias(VALUE_COLUMN)
    )
    assert df.agg(measures.mean(col(VALUE_COLUMN))).first()[0] == Decimal("0.00")


def test_converts_timezone_aware_timestamp_to_utc():
    assert times.as_utc("2026-03-08T03:30:00+01:00") == datetime(2026, 3, 8, 2, 30)
