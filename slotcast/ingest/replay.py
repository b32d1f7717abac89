"""Rebuild flat rows from landed JSON when a run's extract succeeded but its transform was faulty."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from slotcast.functions import names
from slotcast.ingest.payloads import flatten, payload_error
from slotcast.operators.conform import add_lineage_columns
from slotcast.reporting import store_report
from slotcast.schema import FLAT_TYPES, LINEAGE_COLUMNS
from slotcast.session import cached, run_concurrently, materialize
from slotcast.sources.json_files import allow_duplicate_keys, split_documents
from slotcast.sources.landing import LandingZone

REPLAY_RUN_ID = "replay"


def replay(
    files_df: DataFrame,
    landing_zone: LandingZone,
    batch_name: str,
    report_dir: str | None = None,
    types: Mapping[str, str] = FLAT_TYPES,
) -> DataFrame:
    """Flatten JSON payloads, write the rows as CSV to their landing date folders, and return them.

    Rows take the run timestamp from their file name, so they keep their original recency ranking. Rejected documents
    are reported under ``report_dir`` with a reason. Replaying with the same batch name is idempotent.
    """
    allow_duplicate_keys(landing_zone.spark)
    documents_df = split_documents(files_df).withColumn(
        "run_ts", names.parse_payload_timestamp(names.file_name(col("path")))
    )
    rejection_reason = when(col("run_ts").isNull(), "no_run_time").otherwise(
        payload_error(col("document"))
    )
    with cached(documents_df):
        timestamped_df = documents_df.filter(col("run_ts").isNotNull()).select(
            "document",
            "run_ts",
            names.build_output_name(col("run_ts")).alias("name"),
            coalesce(names.landing_date(col("path")), col("run_ts").cast("date")).alias(
                "landing_date"
            ),
        )
        flat_df = flatten(timestamped_df, ["run_ts", "name", "landing_date"], types)
        with_lineage_df = add_lineage_columns(
            flat_df, col("name"), col("run_ts"), lit(REPLAY_RUN_ID)
        )
        replayed_df = materialize(
            with_lineage_df.select("landing_date", *types, *LINEAGE_COLUMNS), "replayed"
        )
        rejected_df = documents_df.select(
            "path", "position", rejection_reason.alias("reason")
        ).dropna(subset=["reason"])
        run_concurrently(
            landing_zone.spark,
            lambda: store_report(rejected_df, "not_replayed", report_dir),
            lambda: landing_zone.land_rows(
                replayed_df, col("landing_date"), lit("replay.csv"), lit(batch_name)
            ),
        )
    return replayed_df.drop("landing_date")
