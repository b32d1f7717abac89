"""Ingest API responses and landed files into the raw table."""
