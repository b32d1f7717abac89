SELECT * EXCLUDE (flat, version_rank), min(ingested_at) OVER alike AS first_ingested_at, count(*) OVER alike AS copies
FROM {{valued_versions}}
WINDOW alike AS (PARTITION BY flat)
QUALIFY version_rank = min(version_rank) OVER alike
