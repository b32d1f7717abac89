WITH cells AS (
    SELECT *, column_name NOT IN ('dt_txt', 'sys_pod', 'city_name', 'city_country', 'weather_main',
        'weather_description', 'weather_icon') AS is_number, if(is_number, TRY_CAST(value AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(* EXCLUDE (source_file_name, source_file_ts, ingested_at))::VARCHAR FROM raw_forecasts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dag_run_id))))
)
SELECT dag_run_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
