SELECT DISTINCT ON (city_id, dt) city_id, dt, city_name, main_temp, main_humidity, wind_speed, pop, rain_3h, snow_3h,
    weather_main, response_id, requested_at
FROM {{flatten_forecasts}} JOIN api_responses USING (response_id)
WHERE http_status NOT BETWEEN 400 AND 599 AND city_id IS NOT NULL AND dt IS NOT NULL
ORDER BY city_id, dt, requested_at DESC, response_id DESC, entry_no DESC
