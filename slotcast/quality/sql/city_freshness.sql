SELECT city_id, max(ingested_at) AS last_ingested_at,
    CASE WHEN max(ingested_at) >= TIMESTAMP '2026-03-22 07:00:00' - INTERVAL 26 HOUR THEN 'pass'
        WHEN max(ingested_at) >= TIMESTAMP '2026-03-22 07:00:00' - INTERVAL 50 HOUR THEN 'warn' ELSE 'error' END AS status,
    max(dt_utc) AS horizon_end, count(DISTINCT dt_utc) FILTER (dt_utc > '2026-03-22 07:00:00') AS future_slots
FROM {{typed_versions}}
WHERE city_id IS NOT NULL
GROUP BY city_id
