SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS row_count, count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (out_of_range) AS range_rows, count(*) FILTER (has_bad_label) AS label_rows,
    count(*) FILTER (has_null OR out_of_range OR has_bad_label) AS bad_rows
FROM {{flagged_versions}}
GROUP BY ALL
