SELECT DISTINCT ON (city_id) local_dt, city_id, city_name, city_country, main_temp, main_feels_like, main_humidity,
    wind_speed, wind_gust, clouds_all, rain_3h, snow_3h, weather_main, weather_description, pop, temp_category,
    wind_category, precip_type
FROM (SELECT *, abs(epoch_us(local_dt) - epoch_us(TIMESTAMP '2026-03-21 13:30:00')) AS away FROM {{labelled_forecasts}})
WHERE away <= 4 * 3600e6
ORDER BY city_id, away, local_dt, dt_utc NULLS LAST
