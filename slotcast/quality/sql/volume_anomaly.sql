WITH volumes AS {{run_volumes}}, history AS (
    SELECT run.dag_run_id, row_count
    FROM extract_runs AS run LEFT JOIN volumes ON volumes.dag_run_id <> run.dag_run_id
    QUALIFY row_number() OVER (
        PARTITION BY run.dag_run_id ORDER BY first_ingested_at DESC NULLS FIRST, volumes.dag_run_id DESC) <= 7
)
SELECT dag_run_id, coalesce(row_count, 0) AS current_count, runs_available, runs_available >= 3 AS checked,
    if(checked, NULL, 'insufficient_history') AS reason, if(checked, mean, NULL) AS rolling_avg,
    rolling_avg / 2 AS threshold, current_count < threshold AS anomalous
FROM (SELECT dag_run_id, count(row_count) AS runs_available, avg(row_count) AS mean FROM history GROUP BY ALL)
LEFT JOIN volumes USING (dag_run_id)
