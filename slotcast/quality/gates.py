"""Row count, volume anomaly and freshness gates, evaluated after loading and before building the models.

The raw table is first aggregated to one row per run or day, so single-partition sorts only handle a few rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from slotcast.errors import QualityGateError
from slotcast.functions.times import TimestampLike, as_utc, at, days_between
from slotcast.operators.checks import ERROR, PASS, WARN

# Freshness thresholds: the maximum age of the latest load before a run warns or fails.
WARN_AFTER = timedelta(hours=26)
ERROR_AFTER = timedelta(hours=50)

# The volume baseline uses up to 7 other runs and requires at least 3. A count below half their mean is anomalous.
RECENT_RUNS = 7
MIN_RUNS = 3
MIN_SHARE_OF_MEAN = 0.5

GATES = ("row_count", "volume", "freshness")


def freshness_status(last_ingested_at: Column, now: Column) -> Column:
    """Return ``pass``, ``warn`` or ``error`` based on the exact age of the last load. A null timestamp is an error."""
    age = now - last_ingested_at
    return (
        when(age <= lit(WARN_AFTER), PASS)
        .when(age <= lit(ERROR_AFTER), WARN)
        .otherwise(ERROR)
    )


def last_loads(
    raw_df: DataFrame, start_time: TimestampLike, num_days: int
) -> DataFrame:
    """Return the ``last_ingested_at`` for each of ``num_days`` daily ``as_of`` times, beginning at ``start_time``."""
    ingested_at = col("ingested_at")
    end_time = at(as_utc(start_time) + timedelta(days=num_days - 1))
    first_visible_day = greatest(
        num_days - 1 - days_between(ingested_at, end_time), lit(0)
    )
    loads_df = raw_df.filter(ingested_at <= end_time).select(
        first_visible_day.alias("day"), ingested_at
    )
    return (
        loads_df.unionByName(
            raw_df.sparkSession.range(0, num_days, 1, 1).toDF("day"),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(F.max(ingested_at).alias("ingested_at"))
        .select(
            (at(start_time) + col("day").cast("interval day")).alias("as_of"),
            F.max(ingested_at).over(Window.orderBy("day")).alias("last_ingested_at"),
        )
    )


def is_stale(raw_df: DataFrame, now: TimestampLike) -> bool:
    """Return whether no rows were ingested in the last 26 hours. File statistics let the scan skip older files."""
    return raw_df.filter(
        col("ingested_at").between(at(as_utc(now) - WARN_AFTER), at(now))
    ).isEmpty()


def run_volumes(raw_df: DataFrame) -> DataFrame:
    """Return each run's ``first_ingested_at`` and ``row_count``."""
    grouped_by_run = raw_df.dropna(subset=["dag_run_id"]).groupBy("dag_run_id")
    return grouped_by_run.agg(
        F.min("ingested_at").alias("first_ingested_at"), count("*").alias("row_count")
    )


def _recency_sort_key() -> Column:
    """Return a run's volume as a struct that sorts from oldest to most recent. Null timestamps sort as most recent."""
    return struct(
        col("first_ingested_at").isNull(),
        "first_ingested_at",
        "dag_run_id",
        "row_count",
    )


def most_recent_runs(volumes_df: DataFrame, limit: int = RECENT_RUNS) -> DataFrame:
    return volumes_df.orderBy(_recency_sort_key().desc()).limit(limit)


def _volume_verdict(current_count: Column, baseline_counts: Column) -> list[Column]:
    """Build the volume anomaly columns that compare a row count with an array of other runs' counts."""
    run_count = array_size(baseline_counts)
    mean = when(
        run_count >= MIN_RUNS,
        aggregate(baseline_counts, lit(0).cast("bigint"), lambda acc, x: acc + x)
        / run_count,
    )
    return [
        run_count.cast("bigint").alias("runs_available"),
        mean.alias("rolling_avg"),
        (mean * MIN_SHARE_OF_MEAN).alias("threshold"),
        (current_count < mean * MIN_SHARE_OF_MEAN).alias("anomalous"),
    ]


def _other_run_counts(recent_runs: Column, run_id: Column) -> Column:
    other_runs = F.filter(
        sort_array(recent_runs, asc=False), lambda run: run["dag_run_id"] != run_id
    )
    return F.slice(other_runs, 1, RECENT_RUNS)["row_count"]


def compare_volumes(raw_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compare each given run's row count with the most recent other runs, including any that came after it."""
    volumes_df = run_volumes(raw_df)
    recent_runs = (
        most_recent_runs(volumes_df, RECENT_RUNS + 1)
        .agg(collect_list(_recency_sort_key()))
        .scalar()
    )
    current_count = coalesce("row_count", lit(0))
    runs_available, *anomaly_columns = _volume_verdict(
        current_count, _other_run_counts(col("recent"), col("dag_run_id"))
    )
    has_baseline = runs_available >= MIN_RUNS
    skip_reason = when(~has_baseline, "insufficient_history")
    return (
        runs_df.join(volumes_df, "dag_run_id", "left")
        .withColumn("recent", recent_runs)
        .select(
            "dag_run_id",
            current_count.alias("current_count"),
            runs_available,
            has_baseline.alias("checked"),
            skip_reason.alias("reason"),
            *anomaly_columns,
        )
    )


def audit_volumes(raw_df: DataFrame) -> DataFrame:
    """Compare each run's row count with a trailing window of prior runs. Later runs never affect earlier results."""
    prior_runs_window = Window.orderBy(_recency_sort_key()).rowsBetween(
        -RECENT_RUNS, -1
    )
    volumes_df = run_volumes(raw_df)
    return volumes_df.withColumn(
        "history", collect_list("row_count").over(prior_runs_window)
    ).select(*volumes_df.columns, *_volume_verdict(col("row_count"), col("history")))


def measure_run(
    load_counts_df: DataFrame, run_id: str | None, now: TimestampLike
) -> Row:
    """Compute a run's ``current_count`` and volume metrics, and table ``freshness``, from ``count_loads`` output."""
    target_run_id = lit(run_id).cast("string")
    ingested_at = col("ingested_at")
    runs_df = load_counts_df.groupBy("dag_run_id").agg(
        F.min(ingested_at).alias("first_ingested_at"),
        F.sum("count").alias("row_count"),
        F.max(when(ingested_at <= at(now), ingested_at)).alias("last"),
    )
    totals_df = runs_df.agg(
        zeroifnull(
            F.sum(when(col("dag_run_id") == target_run_id, col("row_count")))
        ).alias("current_count"),
        collect_list(_recency_sort_key()).alias("runs"),
        freshness_status(F.max("last"), at(now)).alias("freshness"),
    )
    anomaly_columns = _volume_verdict(
        col("current_count"), _other_run_counts(col("runs"), target_run_id)
    )
    return totals_df.select("current_count", "freshness", *anomaly_columns).first()


def gate_statuses(metrics: Row) -> dict[str, str]:
    """Return the status of each gate in evaluation order."""
    statuses = (
        PASS if metrics.current_count else ERROR,
        ERROR if metrics.anomalous else PASS,
        metrics.freshness,
    )
    return dict(zip(GATES, statuses, strict=True))


def enforce_gates(load_counts_df: DataFrame, run_id: str, now: TimestampLike) -> Row:
    """Return the run's metrics, or raise ``QualityGateError`` with the run ID at the first failed gate."""
    metrics = measure_run(load_counts_df, run_id, now)
    for gate, status in gate_statuses(metrics).items():
        if status == ERROR:
            raise QualityGateError(
                f"The run {run_id} fails the {gate} gate: {metrics.asDict()}"
            )
    return metrics
