WITH steps AS (
    SELECT dag_run_id, row_number() OVER walk = 1 AS is_new, flat IS NOT DISTINCT FROM lag(flat) OVER walk AS same,
        TRY_CAST(main_temp::VARCHAR AS DECIMAL(18, 2)) - TRY_CAST(lag(main_temp::VARCHAR) OVER walk AS DECIMAL(18, 2))
            AS change
    FROM {{valued_versions}}
    WHERE city_id IS NOT NULL AND dt IS NOT NULL
    WINDOW walk AS (PARTITION BY city_id, dt ORDER BY version_rank DESC)
)
SELECT dag_run_id, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new AND NOT same) AS revised_rows,
    count(*) FILTER (same) AS unchanged_rows, max(abs(change))::DECIMAL(18, 2) AS max_temp_change
FROM steps
GROUP BY ALL
