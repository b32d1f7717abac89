SELECT dag_run_id, min(ingested_at) AS first_ingested_at, count(*) AS row_count
FROM raw_forecasts WHERE dag_run_id IS NOT NULL GROUP BY ALL
