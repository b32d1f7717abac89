"""Load status and reconciliation queries over landed files, the load history and the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from slotcast.functions import names
from slotcast.operators.conform import union_batches
from slotcast.schema import FILE_IDENTITY
from slotcast.sources.csv_files import count_records
from slotcast.sources.csv_pieces import split_into_pieces

# Load history status values.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
LOAD_SKIPPED = "LOAD_SKIPPED"


def filter_successful_loads(history: DataFrame) -> DataFrame:
    return history.filter(col("status") == LOADED)


def unseen(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return files with no successful load matching their ``FILE_IDENTITY``. A rewritten file counts as new."""
    return files.join(
        filter_successful_loads(history).select(*FILE_IDENTITY),
        list(FILE_IDENTITY),
        "left_anti",
    )


def get_raw_file_names(raw: DataFrame) -> DataFrame:
    return raw.select(col("source_file_name").alias("file_name")).dropna().distinct()


def get_first_load_times(history: DataFrame) -> DataFrame:
    """Return the earliest successful ``loaded_at`` for each ``source_file_name``."""
    file_name = names.file_name(col("path")).alias("source_file_name")
    return (
        filter_successful_loads(history)
        .groupBy(file_name)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )


def get_file_states(files: DataFrame, history: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each landed file as ``new``, ``changed`` or ``loaded``, and flag whether its name is in the raw table."""
    loads = filter_successful_loads(history)
    loaded_identities = (
        loads.select(*FILE_IDENTITY).distinct().withColumn("same", lit(True))
    )
    last_load_by_path = loads.groupBy("path").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    state = (
        when(col("same"), "loaded")
        .when(col("last_loaded_at").isNotNull(), "changed")
        .otherwise("new")
    )
    return (
        files.select(*FILE_IDENTITY, names.file_name(col("path")).alias("file_name"))
        .join(loaded_identities, list(FILE_IDENTITY), "left")
        .join(last_load_by_path, "path", "left")
        .join(
            get_raw_file_names(raw).withColumn("found", lit(True)), "file_name", "left"
        )
        .select(
            "path",
            state.alias("state"),
            "last_loaded_at",
            col("found").isNotNull().alias("name_in_raw"),
        )
    )


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def summarize_loads(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Count files, rows and errors per run, with zeros for runs without loads. Only runs that added rows pass the gate."""
    is_loaded = col("status") == LOADED
    return (
        union_batches([history, runs.select("dag_run_id")])
        .groupBy("dag_run_id")
        .agg(
            count_if(is_loaded).alias("files_loaded"),
            _sum_or_zero(when(is_loaded, col("rows_loaded"))).alias("rows_loaded"),
            _sum_or_zero(when(is_loaded, col("rows_parsed"))).alias("rows_parsed"),
            _sum_or_zero("errors_seen").alias("errors_seen"),
        )
        .withColumn("gate_passed", col("rows_loaded") > 0)
    )


def reconcile(files: DataFrame, history: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare row counts per file name across landed files, the load history and the raw table, and classify mismatches."""
    file_name = names.file_name(col("path")).alias("file_name")
    counts = [
        split_into_pieces(files).select(
            file_name, count_records(col("content")).alias("landed_rows")
        ),
        filter_successful_loads(history).select(
            file_name, coalesce("rows_loaded", lit(0)).alias("history_rows")
        ),
        raw.select(
            col("source_file_name").alias("file_name"), lit(1).alias("raw_rows")
        ).dropna(),
    ]
    landed_rows = col("landed_rows")
    history_rows = col("history_rows")
    raw_rows = col("raw_rows")
    status = (
        when(history_rows.isNull() & (raw_rows == 0), "never_loaded")
        .when(history_rows.isNull(), "no_history")
        .when(history_rows != raw_rows, "count_mismatch")
        .when(landed_rows.isNull(), "no_file")
        .when(landed_rows != raw_rows, "file_mismatch")
        .otherwise("ok")
    )
    return (
        union_batches(counts)
        .groupBy("file_name")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("history_rows").alias("history_rows"),
            _sum_or_zero("raw_rows").alias("raw_rows"),
        )
        .withColumn("status", status)
    )


def check_file_times(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Parse the timestamp in each file name and count that file's raw rows with a different ``source_file_ts``."""
    timestamp_counts = (
        raw.filter(col("source_file_name").isNotNull())
        .groupBy(col("source_file_name").alias("path"), "source_file_ts")
        .agg(count("*").alias("rows"))
    )
    file_name = col("file_name")
    is_mismatch = ~col("source_file_ts").eqNullSafe(
        names.parse_output_timestamp(file_name)
    )
    return (
        union_batches([timestamp_counts, files.select("path")])
        .withColumn("file_name", names.file_name(col("path")))
        .groupBy(file_name)
        .agg(
            _sum_or_zero("rows").alias("raw_rows"),
            _sum_or_zero(when(is_mismatch, col("rows"))).alias("mismatched_rows"),
        )
        .select(
            file_name,
            names.classify_output_name(file_name).alias("form"),
            names.parse_output_timestamp(file_name).alias("file_ts"),
            "raw_rows",
            "mismatched_rows",
        )
    )


def compare_counts(existing_rows: DataFrame, added_rows: DataFrame) -> DataFrame:
    """Count rows and distinct slots per ``source_file_name``, before and after an append."""
    slot_counts = (
        existing_rows.withColumn("is_new", lit(False))
        .unionByName(added_rows.withColumn("is_new", lit(True)))
        .groupBy("source_file_name", "city_id", "dt")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    return slot_counts.groupBy("source_file_name").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_added"),
        F.sum(col("old") + col("new")).alias("rows_after"),
        count_if(col("old") > 0).alias("slots_before"),
        count("*").alias("slots_after"),
    )
