WITH files AS (
    SELECT split_part(path, '/', -1) AS source_file_name, min(loaded_at) AS loaded_at
    FROM load_history WHERE status = 'LOADED' GROUP BY ALL
), loaded AS (
    SELECT * FROM (
        SELECT *, city_id IS NOT NULL AND dt IS NOT NULL
            AND version_rank = min(version_rank) OVER (PARTITION BY city_id, dt) AS is_newest
        FROM {{ranked_versions}}
    ) JOIN files USING (source_file_name)
), marks AS (
    SELECT day, (SELECT max(ingested_at) FROM loaded WHERE loaded_at::DATE < day) AS mark
    FROM (SELECT DISTINCT loaded_at::DATE AS day FROM files)
)
SELECT source_file_name, loaded_at, mark, count(*) AS rows_below_mark, count(*) FILTER (is_newest) AS missed_slots
FROM loaded JOIN marks ON day = loaded_at::DATE
WHERE ingested_at < mark
GROUP BY ALL
