"""Tests for sketches and ML models: error bounds, held-out accuracy, label leakage and reproducibility."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotcast.analytics.queries import MEASURES, approx_measure_quantiles
from slotcast.learning import climates, queries
from slotcast.learning.linear import LinearModel
from slotcast.quality.queries import approx_overlap_by_day
from slotcast.sources.tables import Table
from slotcast.statements import statement
from tests.brute_force import table
from tests.builders import to_epoch_seconds, make_df, hours, make_raw_row, write_dataset
from tests.support import bag, dataset_dir, rows_of, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return (
        dataset_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        """SELECT if(grouping(day) = 1, 'all', 'day'), day, count(*), count(DISTINCT (city_id, dt)),
               count(DISTINCT city_id), count(DISTINCT source_file_name)
           FROM (SELECT *, ingested_at::DATE AS day FROM raw_forecasts) GROUP BY ROLLUP (day)""",
        data_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_overlap_by_day(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for scope, day, row_count, *distinct_counts in rows_of(exact):
        assert estimates[scope, day][0] == row_count
        assert estimates[scope, day][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(statement("latest_forecast"), data_dir).to_pylist():
        for measure in MEASURES:
            if row[measure] is not None:
                groups[row["city_country"], measure].append(float(row[measure]))
    estimates = rows_of(approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for country, measure, count, *quantiles in estimates:
        values = sorted(groups[country, measure])
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - probability * count) <= 0.005 * count + 1
            ]


def _collect_labelled_arrays(df, *columns: str) -> list[np.ndarray]:
    pdf = df.select(*(col(name).cast("double") for name in columns)).toPandas()
    assert np.isfinite(pdf[columns[-1]]).all()
    assert len(pdf.dropna()) >= 1000
    return list(pdf.dropna().to_numpy().T)


def test_temperature_correction_reduces_forecast_mae(spark):
    result_df = queries.learn_temp_correction(spark, dataset_dir("sf0.01"))
    final, forecast, corrected = _collect_labelled_arrays(
        result_df, "final_temp", "forecast_temp", "corrected_temp"
    )
    assert np.abs(corrected - final).mean() < 0.9 * np.abs(forecast - final).mean()


def test_precipitation_model_improves_brier_score(spark):
    is_wet, forecast_prob, predicted_prob = _collect_labelled_arrays(
        queries.learn_precip_chance(spark, dataset_dir("sf0.01")),
        "final_wet",
        "pop",
        "wet_chance",
    )
    assert 0 <= predicted_prob.min() and predicted_prob.max() <= 1
    assert ((predicted_prob - is_wet) ** 2).mean() < 0.9 * (
        (forecast_prob - is_wet) ** 2
    ).mean()


def test_gust_imputation_outperforms_fixed_ratio_baseline(spark):
    gust, wind, prediction = _collect_labelled_arrays(
        queries.impute_wind_gust(spark, dataset_dir("sf0.01")),
        "wind_gust",
        "wind_speed",
        "estimated_gust",
    )
    assert (
        np.abs(prediction - gust).mean()
        < 0.7 * np.abs(wind * gust.sum() / wind.sum() - gust).mean()
    )


ML_QUERIES = [
    queries.learn_temp_correction,
    queries.learn_precip_chance,
    queries.impute_wind_gust,
]


@pytest.mark.parametrize("learn", ML_QUERIES)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, learn):
    def perturb_held_out_labels(row: dict) -> dict:
        if (
            row["dt"] is None
            or row["dt"] < to_epoch_seconds(datetime(2026, 3, 21))
            or row["source_file_ts"] is None
        ):
            return row
        if learn is queries.impute_wind_gust:
            return row | {"wind_gust": row["wind_gust"] and row["wind_gust"] + 100}
        is_last_day = row["dt"] - to_epoch_seconds(row["source_file_ts"]) < 24 * 3600
        return row | {"main_temp": 0.0, "rain_3h": 9.0} if is_last_day else row

    sample_dir = dataset_dir("sf0.001")
    perturbed_dir = write_dataset(
        tmp_path,
        raw_forecasts=[
            perturb_held_out_labels(row) for row in table(sample_dir, "raw_forecasts")
        ][::-1],
    )
    before, after = (
        rows_of(learn(spark, input_dir)) for input_dir in (sample_dir, perturbed_dir)
    )
    assert bag(before) != bag(after)
    assert bag((*row[:-2], row[-1]) for row in before) == bag(
        (*row[:-2], row[-1]) for row in after
    )


@pytest.mark.parametrize("learn", ML_QUERIES)
def test_untrained_model_falls_back_to_forecast_value(spark, tmp_path, learn):
    slot = datetime(2026, 3, 24)
    ((*_, forecast, _, prediction),) = rows_of(
        learn(
            spark,
            write_dataset(
                tmp_path, raw_forecasts=[make_raw_row(slot, slot - hours(30))]
            ),
        )
    )
    assert prediction == float(forecast)


@pytest.mark.parametrize("learn", ML_QUERIES)
def test_predictions_are_finite_on_edge_case_rows(spark, awkward_dir, learn):
    predictions = [row[-1] for row in rows_of(learn(spark, awkward_dir))]
    assert predictions and np.isfinite(predictions).all()


def test_model_round_trips_through_save_and_load(spark, tmp_path):
    features = {"x": col("id"), "constant": lit(1)}
    model = LinearModel.fit(spark.range(50), features, 3 * col("id") + 2)
    model.save(Table(spark, str(tmp_path)))
    loaded = LinearModel.load(Table(spark, str(tmp_path)))
    assert loaded == model
    assert spark.range(10, 11).select(loaded.predict(features)).first()[
        0
    ] == pytest.approx(32, abs=0.01)


def test_climate_clusters_are_compact_and_deterministic(spark):
    rows = rows_of(queries.cluster_city_climates(spark, dataset_dir("sf0.01")))
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    scaled = (features - features.mean(0)) / features.std(0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [((scaled - scaled[labels == label].mean(0)) ** 2).sum(1) for label in range(4)]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.95
    assert distances[labels, range(len(rows))].sum() <= 0.6 * (scaled**2).sum()
    assert bag(queries.cluster_city_climates(spark, dataset_dir("sf0.01"))) == bag(rows)


@pytest.mark.parametrize(
    "temperatures", [[], [5], [5, 5, 9], [1] * 40 + [2, 2.001, 90]]
)
def test_fewer_than_k_distinct_climates_get_one_cluster_each(spark, temperatures):
    cities = [
        {"city_id": n, "temp_avg": t, "humidity_avg": 50, "wind_avg": 3}
        for n, t in enumerate(temperatures)
    ]
    features_df = make_df(
        spark,
        cities,
        "city_id bigint, temp_avg double, humidity_avg double, wind_avg double",
    )
    assert len(
        {row[-1] for row in rows_of(climates.cluster_climates(features_df, 4))}
    ) == len(set(temperatures))


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    def make_forecast(city_id: int, step: int, **overrides) -> dict:
        temp_offset = 10 * np.sin(step)
        defaults = {
            "main_temp": 20 + 30 * city_id + temp_offset,
            "main_feels_like": 18 + 30 * city_id + temp_offset,
            "main_humidity": int(60 - 2 * temp_offset),
        }
        return make_raw_row(
            datetime(2026, 3, 1) + hours(3 * step),
            city_id=city_id,
            **defaults | overrides,
        )

    rows = [make_forecast(city_id, step) for city_id in range(3) for step in range(80)]
    rows += [
        make_forecast(
            0, 80, main_temp=80.0, main_feels_like=78.0
        ),  # An outlier here, but normal for another city.
        make_forecast(1, 80, main_temp=283.15),  # Wrong unit (kelvin).
        make_forecast(
            2, 80, main_temp=92.0, main_feels_like=90.0, main_humidity=84
        ),  # Humidity is normally low at this temperature.
    ]
    scores_df = queries.score_unusual_forecasts(
        spark, write_dataset(tmp_path, raw_forecasts=rows)
    )
    assert scores_df.count() == len(rows)
    assert bag(scores_df.where("unusual").select("city_id", "dt_utc")) == bag(
        (city_id, datetime(2026, 3, 11)) for city_id in range(3)
    )


def test_every_slot_has_finite_anomaly_score(spark, data_dir):
    scores = [
        row[2] for row in rows_of(queries.score_unusual_forecasts(spark, data_dir))
    ]
    assert len(scores) == len(run_sql(statement("known_slots"), data_dir))
    assert np.isfinite(scores).all()
