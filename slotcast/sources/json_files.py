"""Parse JSON text into whole documents, stored as variants to preserve unknown keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, posexplode

from slotcast.functions.evaluation import once
from slotcast.functions.json_values import parse_document
from slotcast.functions.times import TimestampLike, at
from slotcast.reporting import store_report
from slotcast.session import cached
from slotcast.sources.tables import BatchTable


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark rejects them by default.

    This can only be configured per session, so every job that reads JSON calls this at startup.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def disable_variant_shredding(spark: SparkSession) -> None:
    """Disable variant shredding for the session, since shredded variants must be reconstructed on every read."""
    spark.conf.set("spark.sql.variant.writeShredding.enabled", "false")


def with_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a ``document`` column, which is null unless the text is exactly one JSON value."""
    return df.withColumn("document", once(parse_document(col(text_col))))


def split_documents(files: DataFrame) -> DataFrame:
    """Explode each file's top-level JSON array into rows of ``path``, ``position`` and ``document``.

    A non-array value yields a single row. Invalid JSON yields a single row with a null document.
    """
    elements = coalesce(col("document").try_cast("array<variant>"), array("document"))
    return (
        with_document(files, "content")
        .select("path", posexplode(elements).alias("position", "document"))
        .withColumn("position", col("position") + 1)
    )


def load_documents(
    files: DataFrame,
    table: BatchTable,
    loaded_at: TimestampLike,
    report_dir: str | None = None,
) -> DataFrame:
    """Append the files' documents to a table, then store and return a report of the invalid JSON files."""
    allow_duplicate_keys(table.spark)
    documents = split_documents(files).select(
        col("document").alias("payload"),
        at(loaded_at).alias("loaded_at"),
        col("path").alias("source_file"),
        "position",
    )
    with cached(documents):
        table.append(documents.filter(col("payload").isNotNull()))
        invalid_files = documents.filter(col("payload").isNull()).select(
            "source_file", "loaded_at"
        )
        return store_report(invalid_files, "invalid_json_files", report_dir)
