"""Models for temperature bias correction, precipitation probability calibration and wind gust imputation.

Each model learns a *residual* relative to a value already in the row, so an untrained model returns that value
unchanged. Features and training labels are clipped to plausible ranges, so a temperature in kelvins or a -999
sentinel can neither skew the fit nor produce an extreme estimate.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    lit,
    log1p,
    pmod,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from slotcast.functions.labels import is_wet
from slotcast.functions.times import DAY_SECONDS, seconds_between, to_epoch
from slotcast.learning.linear import LinearModel
from slotcast.session import run_concurrently
from slotcast.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Correction:
    """Specification of a correction model. ``estimate`` converts a predicted ``label`` to an estimate of ``truth``."""

    features: Mapping[str, Column]
    label: Column
    truth: Column
    estimate: Callable[[Column], Column]

    def apply(self, df: DataFrame, model: LinearModel) -> DataFrame:
        return df.withColumn("estimate", self.estimate(model.predict(self.features)))


def train_and_apply(
    correction: Correction,
    train_df: DataFrame,
    held_out_df: DataFrame,
    baseline: Column,
    output_dir: str,
) -> DataFrame:
    """Fit the correction model and return the held-out rows with an ``estimate`` column.

    Writes the model to ``<output_dir>/model``, and held-out MAE and MSE for the model and the baseline to
    ``<output_dir>/errors``.
    """
    spark = train_df.sparkSession
    model = LinearModel.fit(train_df, correction.features, correction.label)
    predictions_df = correction.apply(held_out_df, model)
    errors = {
        "model": col("estimate") - correction.truth,
        "baseline": baseline.cast("double") - correction.truth,
    }
    metrics_df = predictions_df.agg(
        count(correction.truth).alias("rows"),
        *(avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
        *(avg(error**2).alias(f"{name}_mse") for name, error in errors.items()),
    )
    metrics_table = Table(spark, f"{output_dir}/errors")
    run_concurrently(
        spark,
        lambda: model.save(Table(spark, f"{output_dir}/model")),
        lambda: metrics_table.replace(metrics_df),
    )
    logger.info("Errors on held-out rows: %s", metrics_table.read().first().asDict())
    return predictions_df


def _clip(value: Column, low: float, high: float) -> Column:
    return (
        when(value < low, low).when(value > high, high).otherwise(value.cast("double"))
    )


def _percent_to_fraction(column_name: str) -> Column:
    return coalesce(_clip(col(column_name), 0, 100) / 100, lit(0.5))


def _daylight_indicator() -> Column:
    return (
        when(col("sys_pod") == "d", 1.0).when(col("sys_pod") == "n", 0.0).otherwise(0.5)
    )


def _lead_in_days() -> Column:
    return _clip(
        seconds_between(col("source_file_ts"), col("dt_utc")) / DAY_SECONDS, 0, 7
    )


TEMPERATURE_INPUTS = ("main_temp", "sys_pod", "city_timezone")


def temperature_correction() -> Correction:
    """Model temperature bias as a diurnal sinusoid scaled by lead time.

    Forecasts overstate the diurnal cycle, increasingly so at longer lead times.
    """
    utc_offset = col("city_timezone")
    local_seconds = to_epoch(col("dt_utc")) + when(
        utc_offset.between(-DAY_SECONDS, DAY_SECONDS), utc_offset
    )
    angle = pmod(local_seconds, lit(DAY_SECONDS)) * (2 * math.pi / DAY_SECONDS)
    diurnal_features = {
        "sin": zeroifnull(sin(angle)),
        "cos": zeroifnull(cos(angle)),
        "daylight": _daylight_indicator(),
    }
    lead_days = _lead_in_days()
    forecast = col("main_temp").cast("double")
    truth = col("outcome").cast("double")
    return Correction(
        features={
            "lead": lead_days,
            **diurnal_features,
            **{
                f"lead_{name}": lead_days * value
                for name, value in diurnal_features.items()
            },
        },
        label=_clip(truth - forecast, -12, 12),
        truth=truth,
        estimate=lambda residual: forecast + residual,
    )


def chance_correction() -> Correction:
    """Calibrate precipitation probability with a piecewise linear curve that flattens with lead time.

    The least-squares fit minimizes the Brier score.
    """
    lead_days = _lead_in_days()
    forecast = col("pop").cast("double")
    truth = col("outcome").cast("double")
    hinge_features = {
        f"above_{knot}": greatest(forecast - knot / 100, lit(0.0))
        for knot in (0, 20, 50, 80, 95)
    }
    return Correction(
        features={
            "lead": lead_days,
            **hinge_features,
            **{
                f"lead_{name}": lead_days * value
                for name, value in hinge_features.items()
            },
        },
        label=truth - forecast,
        truth=truth,
        estimate=lambda residual: _clip(forecast + residual, 0, 1),
    )


GUST_INPUTS = (
    "wind_speed",
    "wind_gust",
    "clouds_all",
    "main_humidity",
    "pop",
    "sys_pod",
    "rain_3h",
    "snow_3h",
)


def gust_correction() -> Correction:
    """Model gusts as sustained wind speed times a gust factor that depends on cloud cover, moisture and time of day."""
    wind_speed = col("wind_speed").cast("double")
    truth = col("wind_gust").cast("double")
    return Correction(
        features={
            "clouds": _percent_to_fraction("clouds_all"),
            "humidity": _percent_to_fraction("main_humidity"),
            "chance": zeroifnull(_clip(col("pop"), 0, 1)),
            "wet": is_wet(col("rain_3h"), col("snow_3h")),
            "daylight": _daylight_indicator(),
            "wind": log1p(_clip(wind_speed, 0, 100)),
        },
        label=_clip(try_divide(truth, wind_speed) - 1, -1, 3),
        truth=truth,
        estimate=lambda relative_residual: wind_speed
        * greatest(1 + relative_residual, lit(0.0)),
    )
