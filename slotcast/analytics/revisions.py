"""Forecast revision analysis. No observations are available, so a slot's lead day 0 forecast serves as ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, least, lit, sqrt, struct, when

from slotcast.functions.labels import is_wet
from slotcast.functions.times import days_between
from slotcast.models.staging import (
    SLOT_KEY_COLUMNS,
    raw_names,
    cast_raw_columns,
    typed,
    filter_non_null_slots,
)
from slotcast.models.versions import newest_first
from slotcast.operators.ranking import first_in_bounded_tasks


def get_latest_forecasts_by_lead(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the typed columns of the latest forecast per slot and ``lead_day`` (lead time in whole days).

    Lead time is measured from fetch time, not load time, so it stays correct for backfilled files.
    """
    fetched_at = col("source_file_ts")
    slot_time = typed("dt_utc")
    forecasts = filter_non_null_slots(raw).filter(fetched_at <= slot_time)
    with_lead_day = forecasts.withColumn(
        "lead_day", days_between(fetched_at, slot_time).cast("int")
    )
    order_by = [fetched_at.desc(), *newest_first(raw_names(columns))]
    latest = first_in_bounded_tasks(
        with_lead_day, ["city_id", "dt", "lead_day"], order_by
    )
    return cast_raw_columns(
        latest, (*SLOT_KEY_COLUMNS, "lead_day", "source_file_ts", *columns)
    )


def with_outcome(forecasts: DataFrame, outcome: Column) -> DataFrame:
    """Return rows with ``lead_day > 0``, adding the ``outcome`` of the slot's lead day 0 row (null if missing).

    Each window partition holds one row per lead day, so this needs one shuffle and no join.
    """
    ground_truth = F.max(when(col("lead_day") == 0, outcome)).over(
        Window.partitionBy(*SLOT_KEY_COLUMNS)
    )
    return forecasts.withColumn("outcome", ground_truth).filter(col("lead_day") > 0)


def compute_errors_by_lead(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per measure and lead day."""
    pairs = with_outcome(get_latest_forecasts_by_lead(raw, measures), struct(*measures))
    decimal_type = "decimal(22,2)"
    errors = pairs.withColumns(
        {name: col(name).cast(decimal_type) - col("outcome")[name] for name in measures}
    )
    error, count = col("error"), F.count("*")
    # Scale errors to whole numbers so that the floating-point sum of squares doesn't depend on row order.
    scaled_error = (error * 100).cast("double")
    return (
        errors.unpivot("lead_day", list(measures), "measure", "error")
        .dropna()
        .groupBy("measure", "lead_day")
        .agg(
            count.alias("pairs"),
            (F.sum(error).cast("double") / count).alias("bias"),
            (F.sum(F.abs(error)).cast("double") / count).alias("mae"),
            (sqrt(avg(scaled_error * scaled_error)) / 100).alias("rmse"),
        )
    )


def get_precip_probability_outcomes(
    raw: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return earlier forecasts with a valid precipitation probability; ``outcome`` is whether lead day 0 was wet."""
    forecasts = get_latest_forecasts_by_lead(
        raw, ("pop", "rain_3h", "snow_3h", *columns)
    )
    return with_outcome(forecasts, is_wet(col("rain_3h"), col("snow_3h"))).filter(
        col("pop").between(0, 1)
    )


def compute_calibration(raw: DataFrame) -> DataFrame:
    """Compute mean probability, share of wet outcomes and Brier score per lead day and 10% probability bin."""
    pop = col("pop").cast("decimal(3,2)")
    outcome = col("outcome").cast("tinyint")
    count = F.count("*")
    return (
        get_precip_probability_outcomes(raw)
        .dropna(subset=["outcome"])
        .groupBy("lead_day", least(floor(pop * 10).cast("int"), lit(9)).alias("bin"))
        .agg(
            count.alias("pairs"),
            (F.sum(pop).cast("double") / count).alias("mean_pop"),
            (F.sum(outcome) / count).alias("wet_share"),
            (F.sum((pop - outcome) * (pop - outcome)).cast("double") / count).alias(
                "brier"
            ),
        )
    )
