SELECT * EXCLUDE (mean), if(runs_available >= 3, mean, NULL) AS rolling_avg, rolling_avg / 2 AS threshold,
    row_count < threshold AS anomalous
FROM (
    SELECT *, count(*) OVER earlier AS runs_available, avg(row_count) OVER earlier AS mean
    FROM {{run_volumes}}
    WINDOW earlier AS (ORDER BY first_ingested_at NULLS LAST, dag_run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
