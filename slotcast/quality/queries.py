"""Data quality checks, gates, profiles, audits and repairs for the tables in a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from slotcast.functions.times import TimestampLike, seconds_between
from slotcast.models import cities, forecasts
from slotcast.models.builds import derive_models
from slotcast.models.queries import (
    REPORT_TIME,
    current_conditions,
    distinct_city_attributes,
)
from slotcast.models.staging import SLOT_KEY_COLUMNS, ingested_before, stage
from slotcast.operators import checks
from slotcast.operators.checks import ERROR, PASS, Check, run_checks
from slotcast.operators.conform import union_batches
from slotcast.quality import audits, gates, profiles, repairs
from slotcast.quality.suite import ACCEPTED_RANGES, forecast_checks, select_checks
from slotcast.session import materialize, temporary_copy
from slotcast.sources.dataset import publish_to_scratch, read_raw, read_table

FIRST_MONITORED_DAY = "2026-02-28"
MONITORED_DAYS = 25


def _build_check_report(
    spark: SparkSession, data_dir: str, suite: Sequence[Check], now: TimestampLike
) -> DataFrame:
    """Return one row per check. Staging is materialized once so that each check reads only the columns it needs."""
    with temporary_copy(stage(read_raw(spark, data_dir)), "staging") as staging:
        models = derive_models(staging, now)
        for check in suite:
            if check.store_failures:
                publish_to_scratch(check.failures(models), check.name)
        report = run_checks(models, suite)
        return spark.createDataFrame(report.toArrow(), report.schema)


def _fact_failures(
    spark: SparkSession,
    data_dir: str,
    check_type: str,
    columns: Sequence[str],
    **parents,
) -> DataFrame:
    (check,) = select_checks(check_type, model="fact")
    fact = stage(read_raw(spark, data_dir), ("city_id", "local_dt", *columns))
    return check.failures({"fact": fact, **parents})


def check_report(
    spark: SparkSession,
    data_dir: str,
    custom_checks: Sequence[Check] = (),
    now: TimestampLike = REPORT_TIME,
) -> DataFrame:
    """Report failures and status for the standard and custom checks, storing failing rows where configured."""
    return _build_check_report(
        spark, data_dir, (*forecast_checks(), *custom_checks), now
    )


def check_not_null(
    spark: SparkSession, data_dir: str, now: TimestampLike = REPORT_TIME
) -> DataFrame:
    """Count the nulls in each required column of each model."""
    report = _build_check_report(spark, data_dir, select_checks("not_null"), now)
    return report.select("model", col("column_names").alias("column_name"), "failures")


def check_unique(
    spark: SparkSession, data_dir: str, now: TimestampLike = REPORT_TIME
) -> DataFrame:
    """Find duplicate city IDs. The distinct city attributes are included to show why they can't be snapshotted."""
    models = {
        "city_dimension": cities.build_city_dimension_from_raw(
            read_raw(spark, data_dir), ["city_id"]
        ),
        "current_conditions": current_conditions(spark, data_dir, now),
        "distinct_city_attributes": distinct_city_attributes(spark, data_dir),
    }
    suite = (
        *select_checks("unique"),
        checks.unique("distinct_city_attributes", "city_id"),
    )
    return union_batches(
        check.failures(models).select(lit(check.model).alias("model"), "*")
        for check in suite
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (city, time) keys in staging, the fact table and the daily summary."""
    staging = materialize(
        stage(read_raw(spark, data_dir), ("dt_utc", *forecasts.SUMMARY_INPUTS)),
        "staging",
    )
    models = {
        "staging": staging,
        "fact": staging,
        "daily_summary": forecasts.summarize_days(staging),
    }
    return union_batches(
        check.failures(models).select(
            lit(check.model).alias("model"),
            "city_id",
            col(check.columns[1]).cast("timestamp_ntz").alias("key_time"),
            "occurrences",
        )
        for check in select_checks("unique_combination")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label that is not an accepted value, with its row count."""

    def build_violation_struct(check: Check) -> Column:
        (column,) = check.columns
        return struct(
            lit(check.model).alias("model"),
            lit(column).alias("column_name"),
            col(column).alias("value"),
        )

    # The enriched model has the same rows as staging, so a single pass validates the labels of both.
    inputs = (
        "sys_pod",
        "weather_main",
        "main_temp",
        "wind_speed",
        "rain_3h",
        "snow_3h",
    )
    labelled = forecasts.with_labels(stage(read_raw(spark, data_dir), inputs))
    violations = checks.explode_violations(
        labelled, select_checks("accepted_values"), build_violation_struct
    )
    return violations.groupBy("model", "column_name", "value").agg(
        count("*").alias("occurrences")
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latest forecasts with out-of-range humidity, cloud cover, precipitation probability or wind direction."""
    staging = stage(read_raw(spark, data_dir), (*SLOT_KEY_COLUMNS, *ACCEPTED_RANGES))
    return audits.find_out_of_range(staging).select(
        *SLOT_KEY_COLUMNS, "column_name", "value"
    )


def check_relationships(
    spark: SparkSession, data_dir: str, dimension_built_at: TimestampLike = "2026-03-08"
) -> DataFrame:
    """Find fact rows whose city is missing from the city dimension as of ``dimension_built_at``."""
    city_dim = cities.build_city_dimension_from_raw(
        ingested_before(read_raw(spark, data_dir), dimension_built_at), ["city_id"]
    )
    return _fact_failures(
        spark,
        data_dir,
        "relationships",
        ("city_name", "ingested_at"),
        city_dimension=city_dim,
    )


def check_temp_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose temperature is outside their own minimum and maximum."""
    return _fact_failures(
        spark, data_dir, "temp_bounds", ("main_temp", "main_temp_min", "main_temp_max")
    )


def _daily_freshness(
    spark: SparkSession, data_dir: str, start: TimestampLike, days: int
) -> DataFrame:
    loads = gates.last_loads(read_raw(spark, data_dir), start, days)
    return loads.withColumn(
        "status", gates.freshness_status(col("last_ingested_at"), col("as_of"))
    )


def stale_table(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = f"{FIRST_MONITORED_DAY} 12:00",
    days: int = MONITORED_DAYS,
) -> DataFrame:
    """Evaluate the staleness alert for each day. The raw table is stale after more than 26 hours without a load."""
    is_stale = col("status") != PASS
    return _daily_freshness(spark, data_dir, start, days).select(
        "as_of", "last_ingested_at", is_stale.alias("stale")
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = f"{FIRST_MONITORED_DAY} 09:00",
    days: int = MONITORED_DAYS,
) -> DataFrame:
    """Report, per day, the age of the latest load and whether the freshness gate passes, warns or stops the run."""
    age = seconds_between(col("last_ingested_at"), col("as_of"))
    return _daily_freshness(spark, data_dir, start, days).select(
        "as_of",
        "last_ingested_at",
        age.alias("age_seconds"),
        "status",
        (col("status") == ERROR).alias("stops_run"),
    )


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the volume gate to each run, flagging row counts below half the mean of the most recent other runs."""
    return gates.compare_volumes(
        read_raw(spark, data_dir), read_table(spark, data_dir, "extract_runs")
    )


def volume_anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical run's row count with the preceding runs."""
    return gates.audit_volumes(read_raw(spark, data_dir))


def recent_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the seven most recent runs, which form the baseline for the next run."""
    return gates.most_recent_runs(gates.run_volumes(read_raw(spark, data_dir)))


def overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the raw table consists of re-forecasts and duplicates."""
    return profiles.measure_overlap(read_raw(spark, data_dir))


def approx_overlap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct slots, cities and files per load day and overall, using stored daily sketches."""
    sketches = publish_to_scratch(
        profiles.sketch_days(read_raw(spark, data_dir)), "day-sketches"
    )
    return profiles.estimate_from_sketches(sketches)


def column_profile_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, minimum and maximum of each flat column per run."""
    return profiles.profile_columns(read_raw(spark, data_dir), "dag_run_id")


def city_freshness(
    spark: SparkSession, data_dir: str, now: TimestampLike = "2026-03-22 07:00"
) -> DataFrame:
    """Report freshness per city, to detect stale cities in an otherwise fresh table."""
    return profiles.freshness_by_city(read_raw(spark, data_dir), now)


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, the cities with too few slots and the cities added or dropped since the previous run."""
    return profiles.completeness_by_run(read_raw(spark, data_dir))


def slot_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's time series caused by missed or incomplete runs."""
    return profiles.coverage_gaps(read_raw(spark, data_dir))


def slot_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each slot's values across loads, oldest first."""
    value_columns = ("main_temp", "main_humidity", "wind_speed", "pop", "weather_main")
    lineage_columns = ("source_file_name", "ingested_at", "dag_run_id")
    return audits.revision_history(
        read_raw(spark, data_dir), (*value_columns, *lineage_columns)
    )


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and unchanged forecasts in each run."""
    return audits.changes_by_run(read_raw(spark, data_dir))


def tie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose latest version was chosen by a tie-breaker, and report whether the tied rows differ."""
    return audits.find_tied_slots(read_raw(spark, data_dir))


def timestamp_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with mismatched epoch and text timestamps, which cause duplicate keys in the fact table."""
    return audits.find_timestamp_mismatches(read_raw(spark, data_dir))


def trace_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each out-of-range raw value with its file, its run and whether a later forecast corrected it."""
    return audits.trace_out_of_range(read_raw(spark, data_dir))


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving files that fall behind the fact table's load-time watermark, so incremental builds miss them."""
    return audits.find_late_files(
        read_raw(spark, data_dir), read_table(spark, data_dir, "load_history")
    )


def quarantine_bad_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return the latest valid forecast for each slot."""
    raw = read_raw(spark, data_dir)
    quarantine = publish_to_scratch(repairs.bad_rows(raw), "quarantine")
    value_columns = (
        "main_temp",
        "main_humidity",
        "clouds_all",
        "wind_speed",
        "wind_deg",
        "pop",
        "weather_main",
    )
    return repairs.latest_valid_forecasts(
        raw, quarantine, (*value_columns, "source_file_name", "ingested_at")
    )


def repair_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of raw with missing cities filled from unambiguous matches, and return the match results."""
    raw = read_raw(spark, data_dir)
    matched = materialize(repairs.match_cities(raw), "matched")
    publish_to_scratch(repairs.fill_missing_cities(raw, matched), "patched-raw")
    return matched.select(
        "source_file_name",
        "dt",
        "main_temp",
        "candidates",
        "match.city_id",
        "match.city_name",
        "match.city_country",
    )


def compact_raw_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the raw table, deduplicated on all non-lineage columns."""
    return publish_to_scratch(
        repairs.deduplicate_raw(read_raw(spark, data_dir)), "compacted-raw"
    )
