"""Profile the raw table for duplicates, cardinality, freshness and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    when,
    xxhash64,
)

from slotcast.functions.parsing import nullify_non_finite
from slotcast.functions.times import TimestampLike, at, floor_div, seconds_between
from slotcast.models.staging import (
    SLOT_KEY_COLUMNS,
    cast_raw_columns,
    typed,
    filter_non_null_slots,
)
from slotcast.models.versions import RAW_SLOT_KEY_COLUMNS
from slotcast.operators.conform import union_batches
from slotcast.operators.grouping import aggregate_in_ranges
from slotcast.operators.sequences import find_gaps
from slotcast.quality.gates import freshness_status
from slotcast.schema import (
    FLAT_COLUMNS,
    FLAT_TYPES,
    RAW_COLUMNS,
    SLOT_SECONDS,
    SLOTS_PER_RUN,
)

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = ("slots", "cities", "files")


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)


def measure_overlap(raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary counting superseded rows, rows with duplicate values, and exact duplicates.

    Full rows, values and slots are progressively coarser grains, so each rolls up from the previous one and all three
    share a single shuffle on the slot key.
    """

    def count_per_slot(df: DataFrame) -> DataFrame:
        distinct_rows_df = df.groupBy(*RAW_COLUMNS).agg(count("*").alias("raw_rows"))
        distinct_values_df = distinct_rows_df.groupBy(*FLAT_COLUMNS).agg(
            _sum_or_zero("raw_rows"), count("*").alias("whole")
        )
        return distinct_values_df.groupBy(*RAW_SLOT_KEY_COLUMNS).agg(
            _sum_or_zero("raw_rows"), _sum_or_zero("whole"), count("*").alias("values")
        )

    slots_df = aggregate_in_ranges(raw_df, RAW_SLOT_KEY_COLUMNS, count_per_slot)
    row_count = col("raw_rows")
    return slots_df.agg(
        _sum_or_zero("raw_rows"),
        _sum_or_zero("whole"),
        _sum_or_zero("values"),
        count("*").alias("slots"),
    ).select(
        row_count,
        raw_df.agg(count_distinct("source_file_name")).scalar().alias("files"),
        "slots",
        (row_count - col("slots")).alias("superseded_rows"),
        (row_count - col("values")).alias("value_repeats"),
        (row_count - col("whole")).alias("exact_repeats"),
    )


def sketch_days(raw_df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and HyperLogLog sketches of slots, cities and files per ``ingest_date``."""
    # xxhash64 skips nulls, so add null flags to keep (null, 5) and (5, null) from colliding.
    slot_hash = xxhash64(isnull("city_id"), "city_id", isnull("dt"), "dt")
    # Sketches ignore empty strings, so hash the file name to count an empty name too.
    file_name_hash = when(
        col("source_file_name").isNotNull(), xxhash64("source_file_name")
    )
    values = (slot_hash, col("city_id"), file_name_hash)
    return raw_df.groupBy(col("ingested_at").cast("date").alias("ingest_date")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in zip(_SKETCH_COLUMNS, values, strict=True)
        ),
    )


def estimate_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and overall distinct counts from the sketches, without rescanning the raw table."""

    def estimate_cardinality(sketch: Column) -> Column:
        return coalesce(hll_sketch_estimate(sketch), lit(0))

    daily_df = sketches_df.select(
        lit("day").alias("scope"),
        "ingest_date",
        "row_count",
        *(estimate_cardinality(col(c)).alias(c) for c in _SKETCH_COLUMNS),
    )
    overall_df = sketches_df.agg(
        lit("all").alias("scope"),
        _sum_or_zero("row_count"),
        *(estimate_cardinality(hll_union_agg(c)).alias(c) for c in _SKETCH_COLUMNS),
    )
    return union_batches([daily_df, overall_df])


def profile_columns(raw_df: DataFrame, group_column: str) -> DataFrame:
    """Compute row, null and exact distinct counts, and the finite numeric min and max, per group and flat column.

    Columns are unpivoted by data type to preserve equality semantics, and values are pre-aggregated before the shuffle.
    """
    value, frequency = col("value"), col("copies")

    def profile_columns_of_type(data_type: str) -> DataFrame:
        columns = [name for name in FLAT_COLUMNS if FLAT_TYPES[name] == data_type]
        numeric_value = (
            lit(None).cast("double")
            if data_type == "string"
            else nullify_non_finite(value.cast("double"))
        )
        return (
            raw_df.unpivot(group_column, columns, "column_name", "value")
            .groupBy(group_column, "column_name", value)
            .agg(count("*").alias("copies"))
            .groupBy(group_column, "column_name")
            .agg(
                F.sum(frequency).alias("row_count"),
                F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
                count(value).alias("distinct_count"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )

    return union_batches(
        map(profile_columns_of_type, dict.fromkeys(FLAT_TYPES.values()))
    )


def freshness_by_city(raw_df: DataFrame, now: TimestampLike) -> DataFrame:
    """Return each city's last ingestion time, freshness status and forecast horizon."""
    slot_time = typed("dt_utc")
    slots_df = (
        raw_df.dropna(subset=["city_id"])
        .groupBy("city_id", "dt")
        .agg(F.max("ingested_at").alias("ingested_at"))
    )
    return slots_df.groupBy("city_id").agg(
        F.max("ingested_at").alias("last_ingested_at"),
        freshness_status(F.max("ingested_at"), at(now)).alias("status"),
        F.max(slot_time).alias("horizon_end"),
        count_if(slot_time > at(now)).alias("future_slots"),
    )


def completeness_by_run(raw_df: DataFrame) -> DataFrame:
    """Count each run's cities: in total, with and without all slots, and added or dropped since the previous run."""
    keyed_df = raw_df.dropna(subset=["dag_run_id", "city_id"])
    city_runs_df = keyed_df.groupBy("dag_run_id", "city_id").agg(
        (count_distinct("dt") >= SLOTS_PER_RUN).alias("complete")
    )
    run_order = [asc_nulls_last("started_at"), asc("dag_run_id")]
    run_starts_df = keyed_df.groupBy("dag_run_id").agg(
        F.min("ingested_at").alias("started_at")
    )
    runs_df = run_starts_df.withColumn(
        "previous_run_id", lag("dag_run_id").over(Window.orderBy(*run_order))
    )
    last_seen_run_id = lag("dag_run_id").over(
        Window.partitionBy("city_id").orderBy(*run_order)
    )
    counts_df = (
        city_runs_df.join(runs_df, "dag_run_id")
        .withColumn("kept", last_seen_run_id == col("previous_run_id"))
        .groupBy("dag_run_id", "previous_run_id", "started_at")
        .agg(
            count("*").alias("cities"),
            count_if("complete").alias("complete_cities"),
            count_if("kept").alias("kept"),
        )
    )
    return counts_df.select(
        "dag_run_id",
        "previous_run_id",
        "cities",
        "complete_cities",
        (col("cities") - col("complete_cities")).alias("short_cities"),
        (col("cities") - col("kept")).alias("new_cities"),
        (lag("cities", default=0).over(Window.orderBy(*run_order)) - col("kept")).alias(
            "lost_cities"
        ),
    )


def coverage_gaps(raw_df: DataFrame) -> DataFrame:
    """Find gaps in each city's time series, with the number of three-hour slots missing from each gap."""
    slots_df = cast_raw_columns(
        filter_non_null_slots(raw_df).select("city_id", "dt").distinct(),
        SLOT_KEY_COLUMNS,
    )
    gap_seconds = seconds_between(col("last_before"), col("first_after"))
    gaps_df = find_gaps(slots_df, ["city_id"], "dt_utc", SLOT_SECONDS)
    return gaps_df.withColumn("missing_slots", floor_div(gap_seconds - 1, SLOT_SECONDS))
