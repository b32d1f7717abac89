WITH staged AS {{known_slots}}
SELECT own.city_id, own.dt_utc, count(*) AS slots, coalesce(sum(other.rain_3h), 0)::DECIMAL(18, 2) AS rain_24h,
    coalesce(sum(other.snow_3h), 0)::DECIMAL(18, 2) AS snow_24h,
    (max(other.main_temp) - min(other.main_temp))::DECIMAL(18, 2) AS temp_swing
FROM staged AS own
JOIN staged AS other
    ON other.city_id = own.city_id AND other.dt_utc <= own.dt_utc AND other.dt_utc > own.dt_utc - INTERVAL 24 HOUR
GROUP BY ALL
