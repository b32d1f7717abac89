WITH wet AS (
    SELECT *, dt_utc - INTERVAL 3 HOUR IS DISTINCT FROM lag(dt_utc) OVER (PARTITION BY city_id ORDER BY dt_utc) AS starts
    FROM {{known_slots}} WHERE rain_3h > 0 OR snow_3h > 0
)
SELECT city_id, min(dt_utc) AS first_slot, max(dt_utc) AS last_slot, count(*) AS slots,
    coalesce(sum(rain_3h), 0)::DECIMAL(18, 2) AS total_rain, coalesce(sum(snow_3h), 0)::DECIMAL(18, 2) AS total_snow,
    max(wind_speed) AS peak_wind
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city_id ORDER BY dt_utc) AS spell FROM wet)
GROUP BY city_id, spell
