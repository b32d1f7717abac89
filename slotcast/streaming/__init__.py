"""Structured Streaming jobs that update tables incrementally as files, API responses and raw rows arrive.

A forecast can be revised or reloaded arbitrarily late, so no job uses a watermark. Unbounded state is stored in the
jobs' own Parquet tables rather than in executor memory, and each batch touches only the day partitions it affects.
"""
