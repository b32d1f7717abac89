"""Test the generic operators on small inputs and against brute-force results. Low thresholds force the skew-handling paths."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, desc, lit

from slotcast.errors import DuplicateKeyError
from slotcast.functions.times import at
from slotcast.operators import checks, joins, joins
from slotcast.operators.components import with_components
from slotcast.operators.conform import (
    align_to_table,
    add_lineage_columns,
    union_batches,
)
from slotcast.operators.grouping import aggregate_in_ranges
from slotcast.operators.history import merge_snapshots
from slotcast.operators.merge import upsert
from slotcast.operators.ranking import number_rows
from slotcast.operators.sequences import (
    find_gaps,
    find_streaks,
    merge_periods,
    with_rolling,
)
from slotcast.operators.spatial import find_neighbourhoods
from slotcast.schema import LINEAGE_COLUMNS
from slotcast.session import create_small_dataframe
from slotcast.sources.tables import Table
from tests.builders import hours
from tests.support import bag, plan_of, rows_of

START = datetime(2026, 3, 1)


def test_add_lineage_columns_overwrites_existing_lineage(spark):
    df = add_lineage_columns(
        spark.range(1), lit("first.csv"), at("2020-01-01"), lit("a")
    ).withColumn("later", lit(1))
    updated_df = add_lineage_columns(
        df, lit("second.csv"), at("2026-03-08 02:30:00.000001"), lit(None)
    )
    expected_ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert updated_df.columns == ["id", "later", *LINEAGE_COLUMNS]
    assert rows_of(updated_df) == [(0, 1, "second.csv", expected_ts, expected_ts, None)]


def test_batches_are_unioned_by_name_and_aligned_to_table_schema(spark):
    df = union_batches(
        [
            create_small_dataframe(spark, [(1, 2)], "a int, b int"),
            create_small_dataframe(spark, [(3, 1)] * 2, "c int, a int"),
        ]
    )
    assert bag(df) == bag([(1, 2, None), (1, None, 3), (1, None, 3)])
    aligned_df, dropped_columns = align_to_table(df, ["c", "a", "z"])
    assert (aligned_df.columns, dropped_columns) == (["a", "c"], ["b"])
    assert align_to_table(df, None) == (df, [])


def test_upsert_replaces_matches_and_never_matches_null(spark):
    target_df = create_small_dataframe(
        spark,
        [(1, "old"), (1, "old"), (2, "kept"), (None, "kept")],
        "key int, value string",
    )
    source_df = create_small_dataframe(
        spark, [(1, 5), (1, 6), (3, 7), (None, 8)], "key int, added int"
    )
    assert bag(upsert(target_df, source_df, ["key"])) == bag(
        [
            (2, "kept", None),
            (None, "kept", None),
            (1, None, 5),
            (1, None, 6),
            (3, None, 7),
            (None, None, 8),
        ]
    )


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(3)
    assert joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS + 1) is df
    assert joins.broadcast_if_small(df) is not df


def test_scd2_history_tracks_changes_and_rejects_duplicate_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    days = [START + hours(24 * n) for n in range(4)]

    def apply_snapshot(day: int, *records: tuple) -> None:
        snapshot_df = create_small_dataframe(
            spark,
            [(*record, days[day]) for record in records],
            "key int, name string, snapshot_at timestamp_ntz",
        )
        merge_snapshots(table, snapshot_df, "key", ["name"])

    apply_snapshot(0, (1, "a"), (2, None), (3, "leaves"))
    apply_snapshot(1, (1, None), (2, None))
    apply_snapshot(2, (1, "a"), (2, None))
    apply_snapshot(2, (1, "a"))
    apply_snapshot(1, (1, None))
    with pytest.raises(DuplicateKeyError, match="key = 2"):
        apply_snapshot(3, (1, "b"), (2, "c"), (2, "d"))
    assert bag(table.read().select("key", "name", "valid_from", "valid_to")) == bag(
        [
            (1, "a", days[0], days[1]),
            (1, None, days[1], days[2]),
            (1, "a", days[2], None),
            (2, None, days[0], None),
            (3, "leaves", days[0], None),
        ]
    )
    assert table.read().select("scd_id").distinct().count() == 5


def test_each_check_type_reports_its_failure_count(spark):
    rows = [
        (1, "x", 0),
        (1, "x", 10),
        (1, "y", 11),
        (None, None, -1),
        (None, None, None),
        (9, "ok", 5),
    ]
    models = {
        "child": create_small_dataframe(spark, rows, "id int, label string, size int"),
        "parent": create_small_dataframe(spark, [(1,), (None,)], "key int"),
    }
    suite = [
        checks.not_null("child", "id"),
        checks.unique("child", "id"),
        checks.unique_combination("child", ["id", "label"]),
        checks.accepted_values("child", "label", ["ok"]),
        checks.accepted_range("child", "size", 0, 10),
        checks.relationships("child", "id", "parent", "key"),
        checks.non_negative("child", "size", severity=checks.WARN),
        checks.Check("child", "own_predicate", ("size",), col("size") > 100),
        checks.Check("parent", "own_query", ("key",), find=lambda df, models: df),
    ]
    report_df = checks.run_checks(models, suite).select(
        "check_type", "failures", "status"
    )
    assert bag(report_df) == bag(
        [
            ("not_null", 2, "error"),
            ("unique", 1, "error"),
            ("unique_combination", 2, "error"),
            ("accepted_values", 2, "error"),
            ("accepted_range", 2, "error"),
            ("relationships", 1, "error"),
            ("non_negative", 1, "warn"),
            ("own_predicate", 0, "pass"),
            ("own_query", 2, "error"),
        ]
    )
    with pytest.raises(ValueError, match="absent"):
        checks.run_checks(models, [checks.not_null("absent", "id")])


@pytest.mark.parametrize("max_window", [10_000, 40])
def test_row_numbers_match_with_and_without_window_splitting(spark, max_window):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(2, 40)]),
            rng.choice([7, 7, rng.randrange(99)]),
        )
        for _ in range(900)
    ]
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(
            (value for row_key, value in rows if row_key == key), reverse=True
        )
        expected += [
            (key, v, n, len(values), previous)
            for n, (previous, v) in enumerate(zip([None, *values], values), 1)
        ]
    numbered_df = number_rows(
        create_small_dataframe(spark, rows, "key int, value int"),
        ["key"],
        [desc("value")],
        col("value"),
        max_window,
    )
    assert bag(numbered_df) == bag(expected)


@pytest.fixture(scope="module")
def series() -> dict[int, list[datetime]]:
    """Return multi-week time series with streaks longer than a week, isolated points, long gaps and irregular intervals."""
    rng = random.Random(5)
    step_hours = {0: [3] * 99 + [1, 5, 400], 1: [3, 3, 6, 1, 200], 2: [3]}
    return {
        key: list(
            itertools.accumulate(
                (hours(rng.choice(choices)) for _ in range(400)),
                initial=datetime(1969, 12, 1),
            )
        )
        for key, choices in step_hours.items()
    }


def _make_series_df(spark, series):
    rows = [
        (key, ts, ts.hour) for key, timestamps in series.items() for ts in timestamps
    ]
    return create_small_dataframe(
        spark, rows, "key int, time timestamp_ntz, size bigint"
    )


def _split_into_runs(timestamps: list[datetime], is_contiguous) -> list[list[datetime]]:
    runs = []
    for ts in timestamps:
        if runs and is_contiguous(ts - runs[-1][-1]):
            runs[-1].append(ts)
        else:
            runs.append([ts])
    return runs


def test_gaps_are_found_across_week_boundaries(spark, series):
    expected = [
        (key, a, b)
        for key, timestamps in series.items()
        for a, b in itertools.pairwise(timestamps)
        if b - a > hours(3)
    ]
    assert bag(
        find_gaps(_make_series_df(spark, series), ["key"], "time", 3 * 3600)
    ) == bag(expected)


def test_streaks_span_week_boundaries(spark, series):
    expected = [
        (key, run[0], run[-1], len(run), sum(ts.hour for ts in run))
        for key, timestamps in series.items()
        for run in _split_into_runs(timestamps, lambda gap: gap == hours(3))
    ]
    assert bag(
        find_streaks(
            _make_series_df(spark, series), ["key"], "time", 3 * 3600, {"size": F.sum}
        )
    ) == bag(expected)


def test_rolling_windows_span_week_boundaries(spark, series):
    expected = [
        (
            key,
            ts,
            ts.hour,
            sum(ts - hours(24) < other_ts <= ts for other_ts in timestamps),
        )
        for key, timestamps in series.items()
        for ts in timestamps
    ]
    rolling_df = with_rolling(
        _make_series_df(spark, series),
        ["key"],
        "time",
        24 * 3600,
        lambda window: {"n": F.count("*").over(window)},
    )
    assert bag(rolling_df) == bag(expected)


def test_periods_merge_up_to_and_including_max_gap(spark, series):
    events_df = _make_series_df(spark, series).select(
        "key",
        col("time").alias("start"),
        col("time").alias("end"),
        lit(1).alias("rows"),
    )
    is_late = dayofmonth("start") % 2 == 0
    merged_df = merge_periods(
        merge_periods(events_df.filter(~is_late), ["key"], hours(5)).union(
            events_df.filter(is_late)
        ),
        ["key"],
        hours(5),
    )
    expected = [
        (key, run[0], run[-1], len(run))
        for key, timestamps in series.items()
        for run in _split_into_runs(timestamps, lambda gap: gap <= hours(5))
    ]
    assert bag(merged_df) == bag(expected)


def _expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _collect_components(labelled_df) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(labelled_df.select("id", "component")):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(n + 1, n) for n in range(499)] + [(500, n) for n in range(500, 800)]
    edges += [(rng.randrange(800, 1200), rng.randrange(800, 1200)) for _ in range(200)]
    labelled_df = with_components(
        spark.range(1200),
        "id",
        create_small_dataframe(spark, edges, "a bigint, b bigint"),
    )
    assert _collect_components(labelled_df) == _expected_components(range(1200), edges)


def _haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = math.sin((lat_a - lat_b) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def _make_points_df(spark, coords):
    return create_small_dataframe(
        spark,
        [(n, *coord, n * n % 17) for n, coord in enumerate(coords)],
        "id bigint, lat double, lon double, value int",
    )


@pytest.mark.parametrize("max_direct", [10**9, 16])
def test_neighbourhoods_match_brute_force(spark, max_direct):
    rng = random.Random(11)
    coords = [(rng.gauss(45, 0.3), rng.gauss(7, 0.4)) for _ in range(150)] + [
        (45.0, 7.0)
    ] * 20
    coords += [
        (rng.gauss(0, 0.5), rng.choice([-1, 1]) * rng.uniform(179, 180))
        for _ in range(30)
    ]
    coords += [
        (rng.choice([90, rng.uniform(89, 90)]), rng.uniform(-180, 180))
        for _ in range(30)
    ]
    expected_pairs = [
        (a, b)
        for a, b in itertools.product(range(len(coords)), repeat=2)
        if _haversine_km(coords[a], coords[b]) <= 25
    ]
    points_df = _make_points_df(spark, coords)
    neighbourhoods = find_neighbourhoods(points_df, "id", "lat", "lon", 25, max_direct)

    points_by_block = defaultdict(list)
    for point, block in rows_of(neighbourhoods.members.select("id", "block")):
        points_by_block[block].append(point)
    assert bag(
        pair
        for a, b in rows_of(neighbourhoods.links)
        for pair in itertools.product(points_by_block[a], points_by_block[b])
    ) == bag(expected_pairs)
    assert _expected_components(
        range(len(coords)), rows_of(neighbourhoods.edges(points_df, "id"))
    ) == _expected_components(range(len(coords)), expected_pairs)

    neighbour_values = defaultdict(list)
    for a, b in expected_pairs:
        neighbour_values[a] += [b * b % 17] * (a != b)
    medians_df = neighbourhoods.with_median(points_df, "value", []).select(
        "id", "neighbours", "neighbour_median"
    )
    assert bag(medians_df) == bag(
        (point, len(values), statistics.median(values))
        for point, values in neighbour_values.items()
        if values
    )


def test_dense_cluster_produces_few_links(spark):
    rng = random.Random(13)
    cluster_df = _make_points_df(
        spark, [(rng.uniform(10, 10.1), rng.uniform(20, 20.1)) for _ in range(3000)]
    )
    neighbourhoods = find_neighbourhoods(cluster_df, "id", "lat", "lon", 25)
    assert neighbourhoods.links.count() <= 64
    assert neighbourhoods.edges(cluster_df, "id").count() < 3100


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_join_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    skewed_df = create_small_dataframe(
        spark,
        [(None if n % 2 else n % 10, n // 4) for n in range(200)],
        "key int, value int",
    )
    lookup_df = create_small_dataframe(
        spark, [(None, "a"), (2, "b"), (3, "c")], "key int, label string"
    )
    joined_df = joins.join_skewed_keys(skewed_df, lookup_df, ["key"], how, max_rows=30)
    assert "_salt" in plan_of(joined_df)
    assert bag(joined_df) == bag(
        joins.null_safe_join(skewed_df, lookup_df, ["key"], how)
    )


def test_aggregate_in_ranges_counts_every_row_and_isolates_skewed_keys(spark):
    rows = [(key, n % 7) for key in (None, 1) for n in range(100)] + [
        (n // 3, n % 2) for n in range(90)
    ]
    df = create_small_dataframe(spark, rows, "key int, value int")
    counts_df = aggregate_in_ranges(
        df,
        ["key"],
        lambda subset_df: subset_df.groupBy("key", "value").count(),
        task_rows=20,
    )
    assert bag(counts_df) == bag((*row, count) for row, count in bag(rows).items())
    assert "rangepartitioning" in plan_of(counts_df) and "hashpartitioning" in plan_of(
        counts_df
    )
