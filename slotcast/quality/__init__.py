"""Data quality: the check suite, pre-build quality gates, profiling, audits and repairs."""
