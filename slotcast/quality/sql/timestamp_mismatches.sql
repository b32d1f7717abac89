SELECT source_file_name, count(*) - count(shift) AS rows_with_one_time, count(shift) AS shifted_rows,
    min(shift) AS min_shift_seconds, max(shift) AS max_shift_seconds
FROM (SELECT *, (epoch_us(local_dt) - epoch_us(dt_utc)) // 1000000 AS shift FROM {{typed_versions}})
WHERE dt_utc IS DISTINCT FROM local_dt
GROUP BY ALL
