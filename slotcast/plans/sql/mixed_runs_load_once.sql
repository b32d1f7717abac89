SELECT dag_run_id, if(run_type = 'manual', 'lenient', 'strict') AS loader, (flattened IS NOT NULL)::BIGINT AS files_loaded,
    coalesce(flattened, 0) AS rows_loaded, rows_loaded AS final_rows
FROM extract_runs
LEFT JOIN (SELECT dag_run_id, count(*) AS flattened FROM {{ingest_run}} GROUP BY ALL) USING (dag_run_id)
QUALIFY dag_run_id = min(dag_run_id) OVER (PARTITION BY run_ts)
