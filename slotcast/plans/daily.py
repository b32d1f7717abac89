"""The scheduled job: extract, land, load, apply quality gates, validate and publish.

Every step is idempotent and is recorded in the journal on completion, so a run restarted after a crash or a
deliberate stop resumes at its first unfinished step.

Runs are incremental, so their cost scales with the new data rather than the full history. A run stages only new
loads, and validates and publishes only the days changed since the last successful run; all others have already passed.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from slotcast.ingest import answers
from slotcast.models.builds import Build, incremental_build
from slotcast.operators.checks import ERROR, Check
from slotcast.plans import ingestion
from slotcast.plans.ingestion import ExtractSummary
from slotcast.plans.refresh import (
    Statuses,
    check_build,
    publish_build,
    publishable_models,
)
from slotcast.plans.warehouse import Run, Warehouse
from slotcast.quality.gates import gate_statuses, measure_run
from slotcast.reporting import store_report
from slotcast.session import run_concurrently
from slotcast.sources.api import Fetcher

logger = logging.getLogger(__name__)

SUCCESS, STOPPED = "success", "stopped"
STEPS = ("extract", "land", "load", "gates", "merge_fact", "summarize")
MAX_RETRIES = 2


class DailyJob:
    """The daily job for one warehouse. ``checks`` overrides the default data quality suite.

    Checks receive complete days of forecasts, but only a subset of days, so they must not compare rows across days.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        fetch: Fetcher,
        checks: Sequence[Check] | None = None,
        max_retries: int = MAX_RETRIES,
    ):
        self.warehouse = warehouse
        self.fetch = fetch
        self.checks = checks
        self.max_retries = max_retries

    def run(self, run: Run, stop_after: str | None = None, retry: bool = False) -> str:
        """Execute a run's unfinished steps, up to and including ``stop_after`` if given.

        Returns ``success``, ``stopped``, or the failure reason: ``extract``, ``transform``, ``row_count``, ``volume``,
        ``freshness`` or ``checks``. Loaded rows stay in the raw table regardless of the outcome. A restarted run
        keeps its original timestamp and landing date.

        By default, a restart does not repeat a completed fetch. With ``retry``, a run whose extract failed refetches
        only the failed locations, as long as it has retries left.
        """
        if stop_after not in (None, *STEPS):
            raise ValueError(f"The steps are {STEPS}, not {stop_after!r}")
        journal = self.warehouse.journal
        run_ts, landing_date = journal.once(
            run, "start", lambda: (run.run_ts.isoformat(), run.landing_date.isoformat())
        )
        run = Run(
            run.run_id, datetime.fromisoformat(run_ts), date.fromisoformat(landing_date)
        )

        attempts = self.tries(run)
        if (
            not attempts
            or retry
            and attempts[-1].failed
            and len(attempts) <= self.max_retries
        ):
            try_no = len(attempts) + 1
            attempts.append(
                ExtractSummary(
                    *journal.once(
                        run, f"extract-{try_no}", lambda: self._extract(run, try_no)
                    )
                )
            )
        if attempts[-1].failed:
            return "extract"

        steps = _Steps(self, run, attempts[-1])
        for previous_step, step in zip(STEPS, STEPS[1:]):
            if previous_step == stop_after:
                return STOPPED
            if failure := journal.once(run, step, getattr(steps, step)):
                return failure
        return SUCCESS

    def tries(self, run: Run) -> list[ExtractSummary]:
        """Return the summary of each completed extract attempt for a run."""
        summaries = []
        while entry := self.warehouse.journal.result(
            run, f"extract-{len(summaries) + 1}"
        ):
            summaries.append(ExtractSummary(*entry))
        return summaries

    def _extract(self, run: Run, try_no: int) -> ExtractSummary:
        summary = ingestion.extract(self.warehouse, [run], self.fetch, try_no)[run]
        if summary.failed:
            responses = answers.read_stored_responses(
                self.warehouse.answers, [run.run_id], try_no
            )
            store_report(
                answers.failed_locations(responses),
                "failed_locations",
                self.warehouse.report_dir,
            )
        return summary


class _Steps:
    """The post-extract steps of a run. Each returns a failure reason, or None on success."""

    def __init__(self, job: DailyJob, run: Run, summary: ExtractSummary):
        self._run = run
        self._fetched = summary
        self._warehouse = job.warehouse
        self._checks = job.checks

    def land(self) -> str | None:
        ingestion.land(self._warehouse, {self._run: self._fetched})
        return None if self._fetched.status == "ok" else "transform"

    def load(self) -> None:
        ingestion.load(self._warehouse, [self._run])

    def gates(self) -> str | None:
        metrics = measure_run(
            self._warehouse.raw.counts(), self._run.run_id, self._run.run_ts
        )
        failed_gate = next(
            (
                gate
                for gate, status in gate_statuses(metrics).items()
                if status == ERROR
            ),
            None,
        )
        if failed_gate:
            logger.warning(
                "The run %s fails the %s gate: %s",
                self._run.run_id,
                failed_gate,
                metrics.asDict(),
            )
        return failed_gate

    def merge_fact(self) -> None:
        """Validate the models, then merge the fact table, overwrite the dimension and snapshot the cities."""
        publish_build(
            self._build,
            self._warehouse.marts,
            publishable_models(self._statuses) - {"daily_summary"},
        )

    def summarize(self) -> str | None:
        """Publish the daily summary. Failed checks only fail the run here, so passing models are still published."""
        publish_build(
            self._build,
            self._warehouse.marts,
            publishable_models(self._statuses) & {"daily_summary"},
        )
        if ERROR in self._statuses.values():
            return "checks"
        self._warehouse.staging.settle()
        return None

    @cached_property
    def _build(self) -> Build:
        warehouse = self._warehouse
        loads = self._warehouse.raw.loads()

        def apply_new_loads(store) -> None:
            if new_loads := [load for load in loads if load > store.last_batch()]:
                store.apply(warehouse.raw.rows_of(new_loads), new_loads[-1])

        run_concurrently(
            warehouse.spark,
            lambda: apply_new_loads(warehouse.staging),
            lambda: apply_new_loads(warehouse.cities),
        )
        return incremental_build(
            warehouse.staging, warehouse.cities.read(), self._run.run_ts
        )

    @cached_property
    def _statuses(self) -> Statuses:
        """Run the checks. Results are not reused across restarts, so a restart revalidates what it publishes."""
        return check_build(self._build, self._warehouse.marts, self._checks)
