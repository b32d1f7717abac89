SELECT city_id, dt, row_number() OVER (slot ORDER BY version_rank DESC) AS version_no, count(*) OVER slot AS versions,
    version_rank = min(version_rank) OVER slot AS is_latest, main_temp, main_humidity, wind_speed, pop, weather_main,
    source_file_name, ingested_at, dag_run_id
FROM {{ranked_versions}}
WHERE city_id IS NOT NULL AND dt IS NOT NULL
WINDOW slot AS (PARTITION BY city_id, dt)
