SELECT path, modified_at, min(loaded_at) AS loaded_at,
    (epoch_us(min(loaded_at)) - epoch_us(modified_at)) // 1000000 AS latency_seconds, min(loaded_at) IS NULL AS overdue
FROM csv_files
LEFT JOIN (
    SELECT * FROM load_history WHERE status = 'LOADED' AND loaded_at BETWEEN modified_at AND modified_at + INTERVAL 1 HOUR
) USING (path, etag, modified_at)
GROUP BY path, modified_at
