"""End-to-end jobs: the scheduled run, the manual run and the quality-gated model refresh."""
