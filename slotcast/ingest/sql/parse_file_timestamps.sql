WITH stamped AS (
    SELECT split_part(source_file_name, '/', -1) AS file_name, source_file_ts, 1 AS is_row
    FROM raw_forecasts WHERE source_file_name IS NOT NULL
), names AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(file_name, 'output_\d{8}_\d{6}(_\d{6})?\.csv')
            THEN try_strptime(file_name, ['output_%Y%m%d_%H%M%S_%f.csv', 'output_%Y%m%d_%H%M%S.csv']) END AS file_ts
    FROM (SELECT file_name FROM stamped UNION SELECT split_part(path, '/', -1) FROM csv_files)
)
SELECT file_name,
    CASE WHEN file_ts IS NULL THEN 'invalid' WHEN length(file_name) = 33 THEN 'micros' ELSE 'seconds' END AS form,
    file_ts, count(is_row) AS raw_rows, count(is_row) FILTER (source_file_ts IS DISTINCT FROM file_ts) AS mismatched_rows
FROM names LEFT JOIN stamped USING (file_name)
GROUP BY file_name, file_ts
