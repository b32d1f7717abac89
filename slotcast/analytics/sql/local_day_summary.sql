SELECT city_id, (dt_utc + to_seconds(city_timezone))::DATE AS local_date,
    min(main_temp_min) AS temp_min, max(main_temp_max) AS temp_max,
    ((sign(sum(main_temp)) * (((abs(sum(main_temp)) * 200)::HUGEINT + count(main_temp))
        // nullif(2 * count(main_temp), 0)))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS temp_avg,
    coalesce(sum(rain_3h), 0)::DECIMAL(18, 2) AS total_rain, coalesce(sum(snow_3h), 0)::DECIMAL(18, 2) AS total_snow,
    count(*) AS forecast_periods
FROM {{known_slots}}
WHERE city_timezone BETWEEN -64800 AND 64800
GROUP BY 1, 2
