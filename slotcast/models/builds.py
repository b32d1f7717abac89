"""Assemble the models for a full or incremental build, before they are validated and published."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from slotcast.functions.times import TimestampLike, as_utc, at
from slotcast.models import cities, forecasts
from slotcast.models.staging import (
    STAGING_COLUMNS,
    StagingStore,
    filter_forecast_days,
    cast_raw_columns,
)
from slotcast.session import run_concurrently, materialize
from slotcast.sources.tables import DEFAULT_DAY_PARTITION, Table

# The column used to partition each model by day. Models not listed here are always built in full.
DAY_COLUMNS = {
    "staging": "local_dt",
    "enriched": "local_dt",
    "fact": "local_dt",
    "daily_summary": "forecast_date",
}


class Build(NamedTuple):
    """The six models derived from a ``versions`` table, with the build's reference time ``now``.

    If ``days`` is set, the models in ``DAY_COLUMNS`` contain only the rows for those days.
    """

    models: dict[str, DataFrame]
    versions: Table
    now: datetime
    days: list[str] | None = None


def derive_models(staging: DataFrame, now: TimestampLike) -> dict[str, DataFrame]:
    """Define the six models as lazy queries over staging. Nothing is computed or stored yet."""
    return _derive_daily_models(staging) | {
        "city_dimension": cities.build_city_dimension(staging),
        "current_conditions": forecasts.nearest_forecasts(staging, at(now)),
    }


def _derive_daily_models(staging: DataFrame) -> dict[str, DataFrame]:
    fact = staging.select(*forecasts.FACT_COLUMNS)
    return {
        "staging": staging,
        "enriched": forecasts.enrich(staging),
        "fact": fact,
        "daily_summary": forecasts.summarize_days(fact),
    }


def read_current_conditions(versions: Table, now: TimestampLike) -> DataFrame:
    """Return current conditions, reading only the one or two day partitions around ``now`` and the default partition."""
    days = {
        str((as_utc(now) + delta).date())
        for delta in (-forecasts.CURRENT_TOLERANCE, forecasts.CURRENT_TOLERANCE)
    }
    candidates = filter_forecast_days(versions, {*days, DEFAULT_DAY_PARTITION})
    return forecasts.nearest_forecasts(
        cast_raw_columns(candidates, STAGING_COLUMNS), at(now)
    )


def full_build(raw: DataFrame, store: StagingStore, now: TimestampLike) -> Build:
    """Rebuild staging from all raw data. Both aggregates are materialized once for validation and publishing."""
    store.rebuild(raw)
    models = derive_models(store.read(STAGING_COLUMNS), now)
    aggregates = ("city_dimension", "daily_summary")
    results = run_concurrently(
        raw.sparkSession,
        *(partial(materialize, models[name], name) for name in aggregates)
    )
    return Build(
        models | dict(zip(aggregates, results, strict=True)), store.table, as_utc(now)
    )


def incremental_build(
    store: StagingStore, dimension: DataFrame, now: TimestampLike
) -> Build:
    """Build the days with pending changes in the store. No other days are read, except those around ``now``."""
    days = store.changed_days()
    models = _derive_daily_models(
        materialize(
            cast_raw_columns(filter_forecast_days(store.table, days), STAGING_COLUMNS),
            "staging",
        )
    )
    unpartitioned = {
        "city_dimension": dimension,
        "current_conditions": read_current_conditions(store.table, now),
    }
    return Build(models | unpartitioned, store.table, as_utc(now), days)
