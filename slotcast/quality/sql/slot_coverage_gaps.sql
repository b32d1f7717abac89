SELECT *, ceil((epoch(first_after) - epoch(last_before)) / 10800)::BIGINT - 1 AS missing_slots
FROM (
    SELECT city_id, lag(dt_utc) OVER (PARTITION BY city_id ORDER BY dt_utc) AS last_before, dt_utc AS first_after
    FROM {{known_slots}}
)
WHERE first_after > last_before + INTERVAL 3 HOUR
