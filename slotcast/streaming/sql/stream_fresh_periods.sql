WITH arrivals AS (
    SELECT city_id, ingested_at,
        ingested_at > lag(ingested_at) OVER (PARTITION BY city_id ORDER BY ingested_at) + INTERVAL 26 HOUR AS starts
    FROM raw_forecasts WHERE city_id IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT city_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    max(ingested_at) + INTERVAL 26 HOUR AS stale_after, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city_id ORDER BY ingested_at) AS period FROM arrivals)
GROUP BY city_id, period
