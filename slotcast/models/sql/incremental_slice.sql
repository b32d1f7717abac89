SELECT * FROM {{full_refresh_fact}}
WHERE ingested_at >= ALL (SELECT ingested_at FROM raw_forecasts WHERE ingested_at < '2026-03-20')
    AND ingested_at >= '1900-01-01'
