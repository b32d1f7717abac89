SELECT runs.dag_run_id, count(*) FILTER (status = 'LOADED') AS files_loaded,
    coalesce(sum(rows_loaded) FILTER (status = 'LOADED'), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_parsed) FILTER (status = 'LOADED'), 0)::BIGINT AS rows_parsed,
    coalesce(sum(errors_seen), 0)::BIGINT AS errors_seen,
    coalesce(sum(rows_loaded) FILTER (status = 'LOADED'), 0) > 0 AS gate_passed
FROM (SELECT dag_run_id FROM extract_runs UNION SELECT dag_run_id FROM load_history) AS runs
LEFT JOIN load_history ON load_history.dag_run_id IS NOT DISTINCT FROM runs.dag_run_id
GROUP BY 1
