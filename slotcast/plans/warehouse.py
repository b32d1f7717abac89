"""Storage layout for all job data and state under a single root directory."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from slotcast.functions.times import TimestampLike
from slotcast.ingest.answers import STORED_RESPONSE_SCHEMA
from slotcast.ingest.raw_store import RawStore
from slotcast.models.cities import CityStore
from slotcast.models.layers import Marts
from slotcast.models.staging import StagingStore
from slotcast.sources.filesystem import FileSystem
from slotcast.sources.json_files import allow_duplicate_keys
from slotcast.sources.landing import LandingZone
from slotcast.sources.tables import BatchTable

_LISTING_SCHEMA = "response_id bigint, dag_run_id string, object_key string, body_bytes bigint, body_sha256 string"
_DRIFT_SCHEMA = "dag_run_id string, field string, drift string, entries bigint"


@dataclass(frozen=True)
class Run:
    """An extraction run. Its timestamp and landing date are fixed, so a retry writes and loads the same files."""

    run_id: str
    run_ts: datetime
    landing_date: date

    @property
    def batch(self) -> str:
        """A filesystem-safe batch ID, hashed from the run ID."""
        return hashlib.sha256(self.run_id.encode()).hexdigest()[:16]


class Journal:
    """Checkpoint store that records the result of each completed step of a run in its own JSON file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = folder

    def result(self, run: Run, step: str) -> Any:
        """Return a step's checkpointed result, or None if the step has not completed."""
        path = self._path(run, step)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def once(self, run: Run, step: str, action: Callable[[], Any]) -> Any:
        """Run and checkpoint ``action`` unless the step has already completed, then return the stored result."""
        if not self._files.exists(self._path(run, step)):
            self._files.create_text(self._path(run, step), json.dumps(action()))
        return self.result(run, step)

    def _path(self, run: Run, step: str) -> str:
        return f"{self._folder}/{run.batch}/{step}.json"


class Warehouse:
    """The tables and directories of one deployment. The constructor does not read or write any data."""

    def __init__(self, spark: SparkSession, root: str):
        allow_duplicate_keys(spark)
        self.spark = spark
        self.root = root
        self.report_dir = f"{root}/findings"
        self.answers = BatchTable(spark, f"{root}/api/answers", STORED_RESPONSE_SCHEMA)
        self.landed_payloads = BatchTable(
            spark, f"{root}/api/landed_payloads", _LISTING_SCHEMA
        )
        self.field_drift = BatchTable(spark, f"{root}/api/field_drift", _DRIFT_SCHEMA)
        self.landing = LandingZone(spark, f"{root}/landing")
        self.raw = RawStore(spark, f"{root}/raw")
        self.staging = StagingStore(spark, f"{root}/staging/newest_versions")
        self.cities = CityStore(spark, f"{root}/staging/furthest_slots")
        self.marts = Marts(spark, root)
        self.journal = Journal(spark, f"{root}/runs")

    def expose(self, now: TimestampLike | None = None) -> None:
        """Register the raw table, its load history and every published model as temporary views."""
        self.raw.rows().createOrReplaceTempView("raw__forecasts")
        self.raw.history().createOrReplaceTempView("raw__load_history")
        self.marts.expose(now)
