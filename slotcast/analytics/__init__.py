"""Forecast analytics: revisions by lead time, time-based summaries and spatial analysis."""
