SELECT * FROM {{run_volumes}} ORDER BY first_ingested_at DESC NULLS FIRST, dag_run_id DESC LIMIT 7
