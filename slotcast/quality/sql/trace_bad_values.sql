WITH cells AS (
    SELECT city_id, dt_utc, source_file_name, dag_run_id, ingested_at, version_rank,
        unnest(['main_humidity', 'clouds_all', 'pop', 'wind_deg']) AS column_name,
        unnest([main_humidity::DOUBLE, clouds_all, pop, wind_deg]) AS value, unnest([100, 100, 1, 360]) AS highest
    FROM {{typed_versions}}
    WHERE city_id IS NOT NULL AND dt_utc IS NOT NULL
)
SELECT city_id, dt_utc, column_name, bad.value AS bad_value, bad.source_file_name, bad.dag_run_id, bad.ingested_at,
    min(other.ingested_at) FILTER (other.ingested_at > bad.ingested_at) AS revised_at,
    first(other.value ORDER BY other.version_rank) AS current_value,
    coalesce(current_value BETWEEN 0 AND min(bad.highest), true) AS healed
FROM cells AS bad JOIN cells AS other USING (city_id, dt_utc, column_name)
WHERE bad.value NOT BETWEEN 0 AND bad.highest
GROUP BY 1, 2, 3, 4, 5, 6, 7, bad.version_rank
