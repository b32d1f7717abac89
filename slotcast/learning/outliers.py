"""Multivariate outlier scoring of forecasts, relative to each city's distribution.

Each measure is converted to a z-score using its city's median and interquartile range, which are robust to a bad run.
The score is the Mahalanobis distance of these z-scores under a correlation matrix shared by all cities, so it is
high both for a single extreme value and for an unusual combination of ordinary values.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    zeroifnull,
)

from slotcast.models.staging import SLOT_KEY_COLUMNS
from slotcast.session import materialize

INPUTS = (
    "main_temp",
    "main_feels_like",
    "main_humidity",
    "main_pressure",
    "clouds_all",
    "wind_speed",
)
OUTLIER_THRESHOLD = 6.0

# Lower bound on each measure's spread, in its own unit, so small changes aren't flagged in low-variance cities.
_MIN_SPREADS = {
    "temperature": 2.0,
    "felt_difference": 2.0,
    "humidity": 5.0,
    "pressure": 2.0,
    "clouds": 20.0,
    "wind": 0.3,
}
_NORMAL_IQR = 1.349
_QUANTILE_ACCURACY = 10_000

# Correlations are estimated from rows with no absolute z-score above this limit, then shrunk slightly towards zero.
_TYPICAL_DEVIATION = 3.0
_SHRINKAGE = 0.05


def _measures() -> dict[str, Column]:
    wind_speed = col("wind_speed")
    return {
        "temperature": col("main_temp"),
        "felt_difference": col("main_feels_like") - col("main_temp"),
        "humidity": col("main_humidity"),
        "pressure": col("main_pressure"),
        "clouds": col("clouds_all"),
        "wind": signum(wind_speed) * log1p(F.abs(wind_speed)),
    }


def _compute_robust_z_scores(slots_df: DataFrame) -> DataFrame:
    """Compute each measure's robust z-score relative to its city's median. Missing values score 0."""
    measures_df = materialize(
        slots_df.select(
            *SLOT_KEY_COLUMNS,
            *(v.cast("double").alias(n) for n, v in _measures().items()),
        ),
        "measures",
    )
    quartiles_df = measures_df.groupBy("city_id").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
                f"_{name}"
            )
            for name in _MIN_SPREADS
        )
    )

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (col(f"_{name}")[i] for i in range(3))
        spread = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREADS[name]))
        return zeroifnull((col(name) - median) / spread).alias(name)

    return materialize(
        measures_df.join(quartiles_df, "city_id").select(
            *SLOT_KEY_COLUMNS, *map(compute_z_score, _MIN_SPREADS)
        ),
        "deviations",
    )


def _fit_whitening_matrix(z_scores_df: DataFrame) -> np.ndarray:
    """Estimate the whitening matrix that decorrelates the z-scores, assuming unit variance."""
    inliers_df = z_scores_df.filter(
        greatest(*map(F.abs, _MIN_SPREADS)) <= _TYPICAL_DEVIATION
    )
    moment_exprs = [
        zeroifnull(avg(col(a) * col(b))) for a in _MIN_SPREADS for b in _MIN_SPREADS
    ]
    num_measures = len(_MIN_SPREADS)
    moments = np.array(inliers_df.agg(*moment_exprs).first()).reshape(
        num_measures, num_measures
    )
    scale = np.sqrt(np.maximum(np.diag(moments), 1e-12))
    correlation = (1 - _SHRINKAGE) * moments / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    return np.linalg.inv(np.linalg.cholesky(correlation.round(6)))


def score_forecasts(slots_df: DataFrame) -> DataFrame:
    """Return each slot's outlier ``score``, ``unusual`` flag, and the name and z-score of its most extreme measure."""
    z_scores_df = _compute_robust_z_scores(slots_df)
    whitened = [
        sum(float(w) * col(name) for w, name in zip(row, _MIN_SPREADS))
        for row in _fit_whitening_matrix(z_scores_df)
    ]
    score = F.round(sqrt(sum(component**2 for component in whitened)), 3)
    top_measure = greatest(
        *(
            struct(F.abs(n).alias("size"), lit(n).alias("name"), col(n).alias("value"))
            for n in _MIN_SPREADS
        )
    )
    return z_scores_df.select(
        *SLOT_KEY_COLUMNS,
        score.alias("score"),
        (score > OUTLIER_THRESHOLD).alias("unusual"),
        top_measure["name"].alias("leading_measure"),
        F.round(top_measure["value"], 3).alias("leading_deviation"),
    )
