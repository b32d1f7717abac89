SELECT as_of, last_ingested_at, coalesce(last_ingested_at + INTERVAL 26 HOUR < as_of, true) AS stale
FROM (
    SELECT as_of, (SELECT max(ingested_at) FROM raw_forecasts WHERE ingested_at <= as_of) AS last_ingested_at
    FROM generate_series(TIMESTAMP '2026-02-28 12:00:00', TIMESTAMP '2026-03-24 12:00:00', INTERVAL 1 DAY) AS days (as_of)
)
