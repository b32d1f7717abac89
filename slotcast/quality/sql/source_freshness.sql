SELECT as_of, last_ingested_at, (epoch_us(as_of) - epoch_us(last_ingested_at)) // 1000000 AS age_seconds,
    CASE WHEN last_ingested_at IS NULL OR last_ingested_at + INTERVAL 50 HOUR < as_of THEN 'error'
        WHEN last_ingested_at + INTERVAL 26 HOUR < as_of THEN 'warn' ELSE 'pass' END AS status,
    status = 'error' AS stops_run
FROM (
    SELECT as_of, (SELECT max(ingested_at) FROM raw_forecasts WHERE ingested_at <= as_of) AS last_ingested_at
    FROM generate_series(TIMESTAMP '2026-02-28 09:00:00', TIMESTAMP '2026-03-24 09:00:00', INTERVAL 1 DAY) AS days (as_of)
)
