SELECT city_id, dt_utc, ingested_at, count(*) AS tie_count, count(DISTINCT source_file_name) AS files,
    count(DISTINCT flat) AS forecasts
FROM (
    SELECT * FROM {{typed_versions}} JOIN (SELECT version_rank, flat FROM {{valued_versions}}) USING (version_rank)
    WHERE city_id IS NOT NULL AND dt_utc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY city_id, dt_utc ORDER BY ingested_at DESC NULLS LAST) = 1
)
GROUP BY ALL HAVING count(*) > 1
