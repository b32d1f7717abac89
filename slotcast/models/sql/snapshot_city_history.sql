WITH dimensions AS (
    SELECT DISTINCT ON (midnight, city_id) midnight, city_id, city_name, city_population
    FROM (SELECT DISTINCT (ingested_at::DATE + 1)::TIMESTAMP AS midnight FROM raw_forecasts)
    JOIN {{typed_versions}} ON ingested_at < midnight AND city_id IS NOT NULL
    ORDER BY midnight, city_id, dt_utc DESC NULLS FIRST, version_rank
), changes AS (
    SELECT * FROM dimensions
    WINDOW city AS (PARTITION BY city_id ORDER BY midnight)
    QUALIFY row_number() OVER city = 1
        OR city_name IS DISTINCT FROM lag(city_name) OVER city
        OR city_population IS DISTINCT FROM lag(city_population) OVER city
)
SELECT city_id, city_name, city_population, md5(city_id || '|' || midnight) AS scd_id, midnight AS updated_at,
    midnight AS valid_from, lead(midnight) OVER (PARTITION BY city_id ORDER BY midnight) AS valid_to
FROM changes
