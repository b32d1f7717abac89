"""Audit slot version history to trace the lineage of invalid values and the changes made by each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from slotcast.functions.times import seconds_between
from slotcast.ingest.history import get_first_load_times
from slotcast.models.staging import (
    SLOT_KEY_COLUMNS,
    cast_raw_columns,
    typed,
    filter_non_null_slots,
)
from slotcast.models.versions import (
    RAW_SLOT_KEY_COLUMNS,
    newest_first,
    oldest_first,
    version_order_columns,
)
from slotcast.operators.checks import Check, explode_violations
from slotcast.operators.joins import join_skewed_keys
from slotcast.operators.ranking import first_per_key, number_rows
from slotcast.quality.suite import ACCEPTED_RANGES, select_checks
from slotcast.schema import FLAT_COLUMNS, MEASURE_TYPE
from slotcast.session import materialize

_TRACED_LINEAGE = ("source_file_name", "dag_run_id", "ingested_at")


def revision_history(raw_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return all versions of each slot with the given raw columns, numbered from oldest to newest."""
    versions_df = raw_df.dropna(subset=RAW_SLOT_KEY_COLUMNS).select(
        *version_order_columns((*RAW_SLOT_KEY_COLUMNS, *columns))
    )
    return number_rows(versions_df, RAW_SLOT_KEY_COLUMNS, oldest_first(columns)).select(
        *RAW_SLOT_KEY_COLUMNS,
        col("position").alias("version_no"),
        col("group_size").alias("versions"),
        (col("position") == col("group_size")).alias("is_latest"),
        *columns,
    )


def changes_by_run(raw_df: DataFrame) -> DataFrame:
    """Return each run's counts of new, revised and unchanged rows, and its largest temperature change."""
    values = struct(*FLAT_COLUMNS)
    versions_df = number_rows(
        raw_df.dropna(subset=RAW_SLOT_KEY_COLUMNS),
        RAW_SLOT_KEY_COLUMNS,
        oldest_first(),
        previous=values,
    )
    temp_change = F.abs(
        typed("main_temp") - col("previous.main_temp").try_cast(MEASURE_TYPE)
    )
    return (
        versions_df.select(
            "dag_run_id",
            (values == col("previous")).alias("same"),
            temp_change.alias("temp_change"),
        )
        .groupBy("dag_run_id")
        .agg(
            count_if(col("same").isNull()).alias("new_rows"),
            count_if(~col("same")).alias("revised_rows"),
            count_if("same").alias("unchanged_rows"),
            F.max("temp_change").try_cast(MEASURE_TYPE).alias("max_temp_change"),
        )
    )


def find_tied_slots(raw_df: DataFrame) -> DataFrame:
    """Find slots with rows tied on the latest ingestion time, and count their distinct files and forecasts.

    Where the forecasts differ, staging picked its row by a tie-breaker (file name or value) rather than by time.
    """
    load_keys = [*RAW_SLOT_KEY_COLUMNS, "ingested_at"]
    keyed_df = filter_non_null_slots(raw_df)
    loads_df = keyed_df.groupBy(*load_keys).agg(count("*").alias("tie_count"))
    ties_df = materialize(
        first_per_key(loads_df, RAW_SLOT_KEY_COLUMNS, [desc("ingested_at")]).filter(
            col("tie_count") > 1
        ),
        "ties",
    )
    forecast = struct(*FLAT_COLUMNS)
    return (
        join_skewed_keys(keyed_df, ties_df, load_keys)
        .groupBy("city_id", typed("dt_utc").alias("dt_utc"), "ingested_at", "tie_count")
        .agg(
            count_distinct("source_file_name").alias("files"),
            count_distinct(forecast).alias("forecasts"),
        )
    )


def find_timestamp_mismatches(raw_df: DataFrame) -> DataFrame:
    """Summarize ``dt_txt`` and ``dt`` mismatches per file. Staging is keyed by one and the fact table by the other."""
    offset_seconds = seconds_between(col("dt_utc"), col("local_dt"))
    return (
        cast_raw_columns(raw_df, ("source_file_name", "dt_utc", "local_dt"))
        .filter(~col("dt_utc").eqNullSafe(col("local_dt")))
        .groupBy("source_file_name")
        .agg(
            count_if(offset_seconds.isNull()).alias("rows_with_one_time"),
            count(offset_seconds).alias("shifted_rows"),
            F.min(offset_seconds).alias("min_shift_seconds"),
            F.max(offset_seconds).alias("max_shift_seconds"),
        )
    )


def find_out_of_range(typed_df: DataFrame) -> DataFrame:
    """Explode typed rows into one row per accepted-range violation, with the ``column_name`` and ``value``."""

    def build_violation_struct(check: Check) -> Column:
        (column,) = check.columns
        return struct(
            lit(column).alias("column_name"), col(column).cast("double").alias("value")
        )

    return explode_violations(
        typed_df, select_checks("accepted_range"), build_violation_struct
    )


def trace_out_of_range(raw_df: DataFrame) -> DataFrame:
    """Return each out-of-range raw value with its lineage, and its slot's next ingestion time and current value.

    Only the versions of slots with at least one violation are shuffled.
    """
    keyed_df = filter_non_null_slots(raw_df)
    out_of_range_df = find_out_of_range(
        cast_raw_columns(
            keyed_df, (*RAW_SLOT_KEY_COLUMNS, *ACCEPTED_RANGES, *_TRACED_LINEAGE)
        )
    )
    violations_df = materialize(out_of_range_df.drop(*ACCEPTED_RANGES), "bad-values")
    versions_df = join_skewed_keys(
        keyed_df,
        violations_df.select(*RAW_SLOT_KEY_COLUMNS).distinct(),
        RAW_SLOT_KEY_COLUMNS,
        "left_semi",
    )

    latest_df = first_per_key(
        versions_df, RAW_SLOT_KEY_COLUMNS, newest_first(ACCEPTED_RANGES)
    )
    current_df = cast_raw_columns(latest_df, (*RAW_SLOT_KEY_COLUMNS, *ACCEPTED_RANGES))
    loads_df = (
        versions_df.select(*RAW_SLOT_KEY_COLUMNS, "ingested_at").dropna().distinct()
    )
    next_loads_df = number_rows(
        loads_df,
        RAW_SLOT_KEY_COLUMNS,
        [desc("ingested_at")],
        previous=col("ingested_at"),
    )

    checks = {check.columns[0]: check for check in select_checks("accepted_range")}
    current_value = coalesce(
        *(when(col("column_name") == name, col(name).cast("double")) for name in checks)
    )
    is_still_invalid = coalesce(
        *(
            when(col("column_name") == name, check.broken)
            for name, check in checks.items()
        )
    )
    return (
        violations_df.join(
            next_loads_df, [*RAW_SLOT_KEY_COLUMNS, "ingested_at"], "left"
        )
        .join(current_df, RAW_SLOT_KEY_COLUMNS)
        .withColumn("dt_utc", typed("dt_utc"))
        .select(
            *SLOT_KEY_COLUMNS,
            "column_name",
            col("value").alias("bad_value"),
            *_TRACED_LINEAGE,
            col("previous").alias("revised_at"),
            current_value.alias("current_value"),
            (~is_still_invalid.eqNullSafe(True)).alias("healed"),
        )
    )


def find_late_files(raw_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Find late-arriving files, which held rows below the nightly fact build's high watermark when loaded.

    ``missed_slots`` counts the slots whose latest version is such a row. Only a full refresh picks them up.
    """
    load_keys = ["source_file_name", "ingested_at"]
    loads_df = (
        raw_df.dropna(subset=load_keys)
        .groupBy(*load_keys)
        .agg(count("*").alias("rows"))
        .join(get_first_load_times(history_df), "source_file_name")
        .withColumn("day", col("loaded_at").cast("date"))
    )
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    watermarks_df = (
        loads_df.groupBy("day")
        .agg(F.max("ingested_at").alias("reached"))
        .select("day", F.max("reached").over(prior_days_window).alias("mark"))
    )
    latest_df = first_per_key(
        raw_df.dropna(subset=RAW_SLOT_KEY_COLUMNS),
        RAW_SLOT_KEY_COLUMNS,
        newest_first(load_keys),
    )
    return (
        loads_df.join(watermarks_df, "day")
        .filter(col("ingested_at") < col("mark"))
        .join(
            latest_df.groupBy(*load_keys).agg(count("*").alias("slots")),
            load_keys,
            "left",
        )
        .groupBy("source_file_name", "loaded_at", "mark")
        .agg(
            F.sum("rows").alias("rows_below_mark"),
            coalesce(F.sum("slots"), lit(0)).alias("missed_slots"),
        )
    )
