SELECT city_id, local_dt, city_name, ingested_at
FROM {{full_refresh_fact}}
ANTI JOIN (SELECT city_id FROM raw_forecasts WHERE ingested_at < '2026-03-08') USING (city_id)
WHERE city_id IS NOT NULL
