WITH RECURSIVE wet AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY dt_utc, city_id) AS cell, * FROM {{known_slots}} WHERE rain_3h > 0 OR snow_3h > 0
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS next FROM wet AS a JOIN wet AS b USING (city_id)
    WHERE abs(epoch(a.dt_utc) - epoch(b.dt_utc)) = 10800
    UNION ALL
    SELECT a.cell, b.cell FROM wet AS a JOIN {{city_distances}} USING (city_id)
    JOIN wet AS b ON b.city_id = other_id AND b.dt_utc = a.dt_utc WHERE km <= 50
), reached (origin, cell) AS (
    SELECT cell, cell FROM wet WHERE cell NOT IN (SELECT cell FROM links WHERE next < cell)
    UNION SELECT origin, next FROM reached JOIN links USING (cell)
)
SELECT min(dt_utc) AS first_slot, arg_min(city_id, cell) AS first_city_id, max(dt_utc) AS last_slot, count(*) AS cells,
    count(DISTINCT city_id) AS cities, coalesce(sum(rain_3h), 0)::DECIMAL(18, 2) AS total_rain,
    coalesce(sum(snow_3h), 0)::DECIMAL(18, 2) AS total_snow
FROM wet JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
