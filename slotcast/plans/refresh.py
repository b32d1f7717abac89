"""Run quality gates and checks, then publish the models. An error blocks a model and everything downstream of it."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from slotcast.functions.times import TimestampLike
from slotcast.ingest.raw_store import count_loads
from slotcast.models.builds import Build, full_build
from slotcast.models.layers import MODELS, Marts
from slotcast.operators.checks import ERROR, PASS, WARN, Check, count_failures
from slotcast.quality.gates import GATES, gate_statuses, measure_run
from slotcast.quality.suite import forecast_checks
from slotcast.session import run_concurrently

logger = logging.getLogger(__name__)

SKIPPED = "skipped"
MODEL_NAMES = tuple(model.name for model in MODELS)

# Maps each step of a build to its status.
Statuses = dict[str, str]

# Maps each step to its upstream step. Gates run in sequence, and the first model depends on the last gate.
_DEPENDENCIES = dict(zip(GATES, (None, *GATES))) | {
    model.name: model.needs or GATES[-1] for model in MODELS
}


def _propagate_skips(statuses: Mapping[str, str]) -> Statuses:
    """Return every step's status, skipping those whose upstream failed or was skipped. The rest default to pass."""
    result: Statuses = {}
    for step, upstream in _DEPENDENCIES.items():
        result[step] = (
            SKIPPED
            if result.get(upstream) in (ERROR, SKIPPED)
            else statuses.get(step, PASS)
        )
    return result


def publishable_models(statuses: Statuses) -> set[str]:
    return {name for name in MODEL_NAMES if statuses[name] in (PASS, WARN)}


def check_build(
    build: Build, marts: Marts, checks: Sequence[Check] | None = None
) -> Statuses:
    """Return each model's most severe check status. Persist failing rows for checks with ``store_failures`` set."""
    checks = checks or forecast_checks()
    failure_counts, *_ = run_concurrently(
        marts.spark,
        lambda: count_failures(build.models, checks).collect(),
        *(
            partial(marts.store_failures, check, build)
            for check in checks
            if check.store_failures
        ),
    )
    severity_by_model: Statuses = {}
    for check_index, failure_count in sorted(failure_counts):
        check = checks[check_index]
        logger.warning(
            "At %s, %s has %d failures (%s)",
            build.now,
            check.name,
            failure_count,
            check.severity,
        )
        if severity_by_model.get(check.model) != ERROR:
            severity_by_model[check.model] = check.severity
    return {
        step: status
        for step, status in _propagate_skips(severity_by_model).items()
        if step in MODEL_NAMES
    }


def publish_build(
    build: Build, marts: Marts, model_names: Collection[str], full_refresh: bool = False
) -> None:
    """Publish the given models in dependency order, writing independent branches concurrently."""

    def publish_branch(name: str) -> None:
        if name in model_names:
            marts.publish(name, build, full_refresh)
        run_concurrently(
            marts.spark,
            *(
                partial(publish_branch, model.name)
                for model in MODELS
                if model.needs == name
            ),
        )

    publish_branch(MODEL_NAMES[0])


def build_unchecked(
    raw_df: DataFrame, marts: Marts, now: TimestampLike, full_refresh: bool = False
) -> None:
    """Build and publish every model from the full raw table, bypassing quality gates and checks."""
    publish_build(
        full_build(raw_df, marts.rebuilt, now), marts, MODEL_NAMES, full_refresh
    )


def refresh(
    raw_df: DataFrame,
    marts: Marts,
    run_id: str | None,
    now: TimestampLike,
    checks: Sequence[Check] | None = None,
) -> Statuses:
    """Evaluate a run's quality gates, then rebuild, check and publish the models from the full raw table.

    Return the status of every step. On error, a model and its downstream models keep their last published data.
    """
    statuses = _propagate_skips(
        gate_statuses(measure_run(count_loads(raw_df), run_id, now))
    )
    if statuses["staging"] != SKIPPED:
        build = full_build(raw_df, marts.rebuilt, now)
        statuses |= check_build(build, marts, checks)
        publish_build(build, marts, publishable_models(statuses), full_refresh=True)
    return statuses
