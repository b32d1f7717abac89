"""The forecast models: staging, the enriched view, the marts and the city history."""
