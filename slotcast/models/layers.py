"""Model registry and publishing: each model's dependencies, storage location and materialization."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.functions.times import TimestampLike, at
from slotcast.models import cities, forecasts
from slotcast.models.builds import DAY_COLUMNS, Build, read_current_conditions
from slotcast.models.staging import STAGING_COLUMNS, StagingStore, cast_raw_columns
from slotcast.operators.checks import Check
from slotcast.sources.tables import Table, day_partition_name


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    materialization: str
    needs: str | None

    @property
    def view_name(self) -> str:
        return f"{self.layer}__{self.name}"


# Listed in dependency order. The fact table depends on the city dimension for its referential integrity check.
MODELS = (
    Model("staging", "staging", "view", None),
    Model("enriched", "intermediate", "view", "staging"),
    Model("city_dimension", "analytics", "table", "staging"),
    Model("city_history", "snapshots", "snapshot", "staging"),
    Model("fact", "analytics", "incremental", "city_dimension"),
    Model("daily_summary", "analytics", "table", "fact"),
    Model("current_conditions", "reports", "view", "enriched"),
)
_BY_NAME = {model.name: model for model in MODELS}


class Marts:
    """Published models, stored under ``<root>/<layer>/<model>`` and readable from any session given the root path.

    Views store no rows. Each is pinned to the staged versions it was validated against, so later loads are not visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rebuilt = StagingStore(spark, f"{root}/staging/rebuilt_versions")
        self._tables = {
            m.name: self._table(f"{m.layer}/{m.name}", DAY_COLUMNS.get(m.name))
            for m in MODELS
        }

    def _table(self, folder: str, day_column: str | None = None) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{folder}",
            part=day_partition_name(col(day_column)) if day_column else None,
        )

    def table(self, name: str) -> Table:
        return self._tables[name]

    def published_at(self, name: str) -> datetime | None:
        """Return the timestamp of the build that last published the model, or None if it was never published."""
        timestamp = self.table(name).note().get("published_at")
        return timestamp and datetime.fromisoformat(timestamp)

    def read(self, name: str, now: TimestampLike | None = None) -> DataFrame:
        """Read a model's last validated data. Current conditions are as of ``now``, defaulting to the publish time."""
        table = self.table(name)
        if _BY_NAME[name].materialization != "view" or not table.exists():
            return table.read()
        if name == "current_conditions":
            return read_current_conditions(table, now or self.published_at(name))
        staging_df = cast_raw_columns(table.read(), (*STAGING_COLUMNS, "tie_count"))
        return forecasts.enrich(staging_df) if name == "enriched" else staging_df

    def expose(self, now: TimestampLike | None = None) -> list[Model]:
        """Register each published model as the temp view ``<layer>__<model>`` and return those models."""
        published = [model for model in MODELS if self.table(model.name).exists()]
        for model in published:
            self.read(model.name, now).createOrReplaceTempView(model.view_name)
        return published

    def publish(self, name: str, build: Build, full_refresh: bool = False) -> None:
        """Publish one model from a build. ``full_refresh`` overwrites the fact table instead of merging into it."""
        materialization = _BY_NAME[name].materialization
        table = self.table(name)
        metadata = {"published_at": build.now.isoformat()}
        if materialization == "view":
            table.point_to(build.versions, **metadata)
        elif materialization == "snapshot":
            snapshot_df = build.models["city_dimension"].withColumn(
                "snapshot_at", at(build.now)
            )
            cities.snapshot_cities(table, snapshot_df, **metadata)
        elif materialization == "incremental" and not full_refresh:
            forecasts.merge_fact(
                table,
                forecasts.filter_since_last_build(build.models[name], table),
                **metadata,
            )
        else:
            table.replace(
                build.models[name],
                build.days if name in DAY_COLUMNS else None,
                **metadata,
            )

    def failures(self, check_name: str) -> DataFrame:
        """Read the failing rows stored for a check."""
        return self._table(f"failures/{check_name}").read()

    def store_failures(self, check: Check, build: Build) -> None:
        """Overwrite a check's stored failures. If partitioned by day, partitions outside the build are preserved."""
        failures_df = check.failures(build.models)
        day_column = DAY_COLUMNS.get(check.model)
        if day_column in failures_df.columns:
            self._table(f"failures/{check.name}", day_column).replace(
                failures_df, build.days
            )
        else:
            self._table(f"failures/{check.name}").replace(failures_df)
