SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NA', '-999'), NULL, COLUMNS(*))
FROM (
    SELECT flat.* EXCLUDE (response_id, entry_no), strftime(run_ts, 'output_%Y%m%d_%H%M%S_%f.csv') AS source_file_name,
        run_ts AS source_file_ts, run_ts AS ingested_at, dag_run_id
    FROM {{flatten_forecasts}} AS flat
    JOIN {{fetch_payloads}} USING (response_id)
    JOIN {{extract_statuses}} USING (dag_run_id)
    WHERE status = 'loaded'
)
