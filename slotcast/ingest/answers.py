"""Store API responses and classify them as successes or failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from slotcast.functions.json_values import extract_integer_text, is_empty_value
from slotcast.ingest.payloads import payload_error
from slotcast.operators.joins import broadcast_if_small
from slotcast.operators.ranking import first_per_key
from slotcast.schema import ANSWER_SCHEMA
from slotcast.sources.api import REQUEST_KEY, Fetcher, Retry
from slotcast.sources.json_files import disable_variant_shredding, with_document
from slotcast.sources.tables import BatchTable

OK = "ok"
# Response bodies are parsed on write; all downstream steps read the parsed document.
STORED_RESPONSE_SCHEMA = f"{ANSWER_SCHEMA}, document variant, outcome string, payload_error string, city string, try_no int"

_RESPONSE_KEY = ["dag_run_id", "try_no", "response_id"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document``, request ``outcome``, ``payload_error`` and ``city`` ID to each response."""
    document = col("document")
    outcome = (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status").between(400, 599), "bad_status")
        .when(document.isNull(), "invalid_json")
        .when(is_empty_value(col("body")), "empty")
        .otherwise(OK)
    )
    return with_document(responses, "body").withColumns(
        {
            "outcome": outcome,
            "payload_error": payload_error(document),
            "city": extract_integer_text(document, "$.city.id"),
        }
    )


def read_stored_responses(
    table: BatchTable, run_ids: Sequence[str], max_try_no: int = 1
) -> DataFrame:
    """Read the stored responses for the given runs, from try 1 through ``max_try_no``."""
    return table.read(
        f"{run_id}/{try_no}"
        for run_id in run_ids
        for try_no in range(1, max_try_no + 1)
    )


def fetch_attempt_if_missing(
    table: BatchTable, fetch: Fetcher, run_ids: Sequence[str], try_no: int = 1
) -> DataFrame:
    """Fetch try ``try_no`` for runs that haven't stored it, and return all classified responses up to that try.

    The first try requests every location; retries request only those still failing. Responses are written by the
    tasks that fetch them, so neither executor loss nor a restart repeats a request whose response was stored.
    """
    if missing_run_ids := [
        run_id for run_id in run_ids if not table.has(f"{run_id}/{try_no}")
    ]:
        if try_no == 1:
            fetched = fetch(missing_run_ids)
        else:
            failed = failed_locations(
                read_stored_responses(table, missing_run_ids, try_no - 1)
            )
            fetched = fetch(missing_run_ids, Retry(try_no, failed.select(*REQUEST_KEY)))
        classified = classify_responses(fetched).withColumn("try_no", lit(try_no))
        disable_variant_shredding(classified.sparkSession)
        table.append_each(
            classified,
            [f"{run_id}/{try_no}" for run_id in missing_run_ids],
            concat_ws("/", *_RESPONSE_KEY[:2]),
        )
    return read_stored_responses(table, run_ids, try_no)


def _get_latest_outcomes(responses: DataFrame) -> DataFrame:
    order_by = [desc("try_no"), desc("attempt"), desc("response_id")]
    return first_per_key(responses.drop("body", "document"), REQUEST_KEY, order_by)


def get_latest_responses(
    responses: DataFrame, superseded_count: int | None = None
) -> DataFrame:
    """Return the latest response per run and location. ``superseded_count`` is the number of older responses, if known.

    Responses are ranked without their bodies, then the few superseded ones are removed from a plain scan by anti join.
    """
    superseded_keys = responses.select(_RESPONSE_KEY).join(
        _get_latest_outcomes(responses), _RESPONSE_KEY, "left_anti"
    )
    superseded_count = (
        superseded_keys.count() if superseded_count is None else superseded_count
    )
    return (
        responses.join(
            broadcast_if_small(superseded_keys, superseded_count),
            _RESPONSE_KEY,
            "left_anti",
        )
        if superseded_count
        else responses
    )


def failed_locations(responses: DataFrame) -> DataFrame:
    """Return the locations whose latest response in a run failed, with that response's ``outcome``."""
    return (
        _get_latest_outcomes(responses)
        .filter(col("outcome") != OK)
        .select(*REQUEST_KEY, "try_no", "http_status", "outcome")
    )


def summarize_runs(responses: DataFrame, try_no: int = 1) -> DataFrame:
    """Count each run's latest responses (``answers``), how many of them came from try ``try_no`` (``asked``),
    how many ``failed`` or are ``malformed``, and how many older responses they ``superseded``.
    """
    latest = F.max(
        struct("try_no", "attempt", "response_id", "outcome", "payload_error")
    )
    return (
        responses.groupBy(*REQUEST_KEY)
        .agg(latest.alias("last"), count("*").alias("requests"))
        .groupBy("dag_run_id")
        .agg(
            count("*").alias("answers"),
            count_if(col("last.try_no") == try_no).alias("asked"),
            count_if(col("last.outcome") != OK).alias("failed"),
            count("last.payload_error").alias("malformed"),
            F.sum(col("requests") - 1).alias("superseded"),
        )
    )


def report_requests(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Report the request outcome per run and location. A single failed location fails the whole run."""
    attempt_counts = responses.groupBy(*REQUEST_KEY).agg(
        count_distinct("try_no", "attempt").alias("attempts")
    )
    run_summaries = summarize_runs(responses).collect()
    location_attempts = broadcast_if_small(
        attempt_counts.join(locations, "location_id", "left"),
        sum(run.answers for run in run_summaries),
    )
    body = when(col("outcome") == OK, col("body")).alias("body")
    run_failed = (
        col("dag_run_id")
        .isin([run.dag_run_id for run in run_summaries if run.failed])
        .alias("run_failed")
    )
    return (
        get_latest_responses(responses, sum(run.superseded for run in run_summaries))
        .join(location_attempts, list(REQUEST_KEY), "left")
        .select(
            *REQUEST_KEY,
            "place",
            "attempts",
            "response_id",
            "outcome",
            body,
            run_failed,
        )
    )
