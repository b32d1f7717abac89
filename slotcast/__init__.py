"""Spark jobs that ingest, version, validate and model weather forecasts.

A forecast describes one *slot*: a city and a three-hour interval. Consecutive runs overlap on most slots, so the
raw table holds many *versions* of each. This package lands and loads those versions, deduplicates to the latest,
and publishes the derived tables once their data quality checks pass.
"""

__version__ = "0.1.0"
