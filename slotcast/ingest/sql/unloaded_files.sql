WITH loads AS (SELECT * FROM load_history WHERE status = 'LOADED')
SELECT path,
    CASE WHEN (path, etag, modified_at) IN (SELECT (path, etag, modified_at) FROM loads) THEN 'loaded'
        WHEN path IN (SELECT path FROM loads) THEN 'changed' ELSE 'new' END AS state,
    (SELECT max(loaded_at) FROM loads WHERE loads.path = csv_files.path) AS last_loaded_at,
    EXISTS (SELECT 1 FROM raw_forecasts WHERE source_file_name = split_part(path, '/', -1)) AS name_in_raw
FROM csv_files
