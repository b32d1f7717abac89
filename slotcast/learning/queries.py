"""Queries that train and apply the models on a dataset directory's raw table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from slotcast.analytics import revisions
from slotcast.functions.times import TimestampLike, at
from slotcast.learning import climates, corrections, outliers
from slotcast.models.staging import SLOT_KEY_COLUMNS, stage, stage_non_null_slots
from slotcast.session import materialize, scratch_folder
from slotcast.sources.dataset import publish_to_scratch, read_raw

logger = logging.getLogger(__name__)


def _correct_with_time_split(
    examples_df: DataFrame,
    cutoff: TimestampLike,
    correction: corrections.Correction,
    baseline: Column,
) -> DataFrame:
    """Train on slots before ``cutoff`` and apply the correction to slots at or after it."""
    examples_df = materialize(examples_df, "examples")
    is_training = col("dt_utc") < at(cutoff)
    output_dir = scratch_folder(examples_df.sparkSession, "correction")
    return corrections.train_and_apply(
        correction,
        examples_df.filter(is_training),
        examples_df.filter(~is_training),
        baseline,
        output_dir,
    )


def learn_temp_correction(
    spark: SparkSession, data_dir: str, held_out_from: TimestampLike = "2026-03-17"
) -> DataFrame:
    """Bias-correct early temperature forecasts, using past revisions to predict the final-day forecast."""
    forecasts_df = revisions.get_latest_forecasts_by_lead(
        read_raw(spark, data_dir), corrections.TEMPERATURE_INPUTS
    )
    examples_df = revisions.with_outcome(forecasts_df, col("main_temp")).dropna(
        subset=["main_temp"]
    )
    return _correct_with_time_split(
        examples_df,
        held_out_from,
        corrections.temperature_correction(),
        col("main_temp"),
    ).select(
        *SLOT_KEY_COLUMNS,
        "lead_day",
        col("main_temp").alias("forecast_temp"),
        col("outcome").alias("final_temp"),
        col("estimate").alias("corrected_temp"),
    )


def learn_precip_chance(
    spark: SparkSession, data_dir: str, held_out_from: TimestampLike = "2026-03-17"
) -> DataFrame:
    """Calibrate early precipitation probabilities against how often the final forecast was wet."""
    examples_df = revisions.get_precip_probability_outcomes(read_raw(spark, data_dir))
    return _correct_with_time_split(
        examples_df, held_out_from, corrections.chance_correction(), col("pop")
    ).select(
        *SLOT_KEY_COLUMNS,
        "lead_day",
        "pop",
        col("outcome").alias("final_wet"),
        col("estimate").alias("wet_chance"),
    )


def impute_wind_gust(
    spark: SparkSession, data_dir: str, held_out_from: TimestampLike = "2026-03-21"
) -> DataFrame:
    """Impute missing wind gusts, and estimate gusts for later, held-out forecasts to evaluate the model."""
    slots_df = stage_non_null_slots(
        read_raw(spark, data_dir), corrections.GUST_INPUTS
    ).filter(col("wind_speed") >= 0)
    slots_df = materialize(slots_df, "examples")
    is_training = col("wind_gust").isNotNull() & (col("dt_utc") < at(held_out_from))
    train_df = slots_df.filter(is_training)
    (gust_factor,) = train_df.agg(
        try_divide(F.sum("wind_gust").cast("double"), F.sum("wind_speed"))
    ).first()
    baseline = col("wind_speed") * (1.0 if gust_factor is None else gust_factor)
    predictions_df = corrections.train_and_apply(
        corrections.gust_correction(),
        train_df,
        slots_df.filter(~is_training),
        baseline,
        scratch_folder(spark, "gusts"),
    )
    return predictions_df.select(
        *SLOT_KEY_COLUMNS,
        "wind_speed",
        "wind_gust",
        col("estimate").alias("estimated_gust"),
    )


def cluster_city_climates(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster cities by mean temperature, humidity and wind speed. Also writes and logs the cluster centres."""
    staging_df = stage(
        read_raw(spark, data_dir), ("city_id", *climates.CLIMATE_FEATURES.values())
    )
    clustered_df = climates.cluster_climates(
        climates.compute_climate_features(staging_df), num_clusters
    )
    for centre in sorted(
        publish_to_scratch(
            climates.compute_cluster_centres(clustered_df), "climate-centres"
        ).collect()
    ):
        logger.info("Climate centre: %s", centre.asDict())
    return clustered_df


def score_unusual_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city outlier scores for the latest forecasts, to catch errors that rule-based checks miss."""
    return outliers.score_forecasts(
        stage_non_null_slots(read_raw(spark, data_dir), outliers.INPUTS)
    )
