SELECT dag_run_id, 'manual_' || epoch_us(run_ts) // 1000000 AS manual_id, status,
    if(status IN ('loaded', 'transform_failed'), run_ts::DATE, NULL) AS landed_date,
    if(landed_date IS NULL, 0, answers) AS payloads_landed,
    if(status = 'loaded', strftime(run_ts, 'output_%Y%m%d_%H%M%S_%f.csv'), NULL) AS source_file_name,
    coalesce(flattened, 0) AS rows_loaded
FROM {{extract_statuses}}
LEFT JOIN (SELECT dag_run_id, count(*) AS flattened FROM {{ingest_run}} GROUP BY ALL) USING (dag_run_id)
WHERE run_type = 'manual'
