"""Fetch live or recorded responses from the forecast API.

A *fetcher* takes run IDs and returns one row per request, conforming to ``ANSWER_SCHEMA``. When also given a
``Retry``, it requests only the locations listed there.
"""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, xxhash64

REQUEST_KEY = ("dag_run_id", "location_id")


class Retry(NamedTuple):
    """The attempt number, starting at 2, and the ``REQUEST_KEY`` columns of the requests to retry."""

    try_no: int
    requests: DataFrame


class Fetcher(Protocol):
    def __call__(
        self, run_ids: Sequence[str], retry: Retry | None = None
    ) -> DataFrame: ...


# Requests the forecast for one place. Returns the HTTP status and body; the status is None if no response arrives.
Request = Callable[[str], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 10
MAX_ATTEMPTS = 3

_ATTEMPT_SCHEMA = "dag_run_id string, location_id bigint, attempt int, requested_at timestamp_ntz, http_status int, body string"
_LOCATIONS_PER_BATCH = 200


def recorded(answers: DataFrame) -> Fetcher:
    """Return a fetcher that replays recorded responses in evenly sized partitions, regardless of table layout."""

    def fetch(run_ids: Sequence[str], retry: Retry | None = None) -> DataFrame:
        return _repartition_responses(
            _filter_retry_requests(_filter_by_runs(answers, run_ids), retry), run_ids
        )

    return fetch


def recorded_by_attempt(answers: DataFrame) -> Fetcher:
    """Return a fetcher that replays responses by attempt number. Locations without that attempt time out."""

    def fetch(run_ids: Sequence[str], retry: Retry | None = None) -> DataFrame:
        run_responses = _filter_by_runs(answers, run_ids)
        attempt, requests = retry or (1, run_responses.select(*REQUEST_KEY).distinct())
        responses = run_responses.where(col("attempt") == attempt)
        unmatched = requests.join(responses, list(REQUEST_KEY), "left_anti")
        timeouts = unmatched.withColumns(
            {"attempt": lit(attempt), "response_id": xxhash64(*REQUEST_KEY)}
        )
        return _repartition_responses(
            _filter_retry_requests(responses, retry).unionByName(
                timeouts, allowMissingColumns=True
            ),
            run_ids,
        )

    return fetch


def _repartition_responses(answers: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Rebalance multiple runs by run ID to limit the file count, or repartition a single run across all cores."""
    if len(run_ids) > 1:
        return answers.hint("rebalance", "dag_run_id")
    return answers.repartition(
        answers.sparkSession.sparkContext.defaultParallelism, "response_id"
    )


def _filter_by_runs(answers: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    return answers.where(col("dag_run_id").isin(list(run_ids)))


def _filter_retry_requests(df: DataFrame, retry: Retry | None) -> DataFrame:
    return (
        df.join(retry.requests, list(REQUEST_KEY), "left_semi").select(df.columns)
        if retry
        else df
    )


def live_fetcher(
    locations: DataFrame,
    request: Request,
    connections: int = 8,
    attempts: int = MAX_ATTEMPTS,
    pause: float = 1.0,
) -> Fetcher:
    """Return a fetcher that requests each location's ``place`` from the executors, at most ``connections`` at a time.

    Failed requests are retried with exponential backoff starting at ``pause`` seconds. Every attempt is returned.
    """

    def is_valid_response(status: int | None, body: str | None) -> bool:
        try:
            return (
                status is not None
                and not 400 <= status <= 599
                and bool(json.loads(body or ""))
            )
        except ValueError:
            return False

    def request_with_retries(
        run_id: str, location_id: int, place: str
    ) -> Iterator[tuple]:
        for attempt in range(1, attempts + 1):
            requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
            status, body = request(place)
            yield run_id, location_id, attempt, requested_at, status, body
            if attempt == attempts or is_valid_response(status, body):
                return
            time.sleep(pause * 2 ** (attempt - 1))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _LOCATIONS_PER_BATCH):
                requests = batch.iloc[start : start + _LOCATIONS_PER_BATCH].itertuples(
                    index=False
                )
                yield pd.DataFrame(
                    [
                        response
                        for row in requests
                        for response in request_with_retries(*row)
                    ]
                )

    def fetch(run_ids: Sequence[str], retry: Retry | None = None) -> DataFrame:
        requests = locations.select(
            explode(lit(list(run_ids))).alias("dag_run_id"), "location_id", "place"
        )
        partitioned_requests = _filter_retry_requests(requests, retry).repartition(
            connections, "location_id"
        )
        responses = partitioned_requests.mapInPandas(fetch_partition, _ATTEMPT_SCHEMA)
        return responses.select(
            xxhash64("dag_run_id", "location_id", "attempt").alias("response_id"), "*"
        )

    return fetch


def http_get(url_template: str, timeout: float = TIMEOUT_SECONDS) -> Request:
    """Build a ``Request`` from a URL containing ``{place}`` and any shared parameters, such as units and an API key."""

    def request(place: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(
                url_template.format(place=quote(place, safe="")), timeout=timeout
            ) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    return request
