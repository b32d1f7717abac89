WITH counts AS (
    SELECT count(*) AS raw_rows, count(DISTINCT source_file_name) AS files,
        (SELECT count(*) FROM (SELECT DISTINCT city_id, dt FROM raw_forecasts)) AS slots,
        (SELECT count(*) FROM {{compact_raw_repeats}}) AS distinct_values,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_forecasts)) AS distinct_rows
    FROM raw_forecasts
)
SELECT raw_rows, files, slots, raw_rows - slots AS superseded_rows, raw_rows - distinct_values AS value_repeats,
    raw_rows - distinct_rows AS exact_repeats
FROM counts
