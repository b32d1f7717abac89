SELECT local_dt, city_country, city_name, city_id, main_temp, main_temp_min, main_temp_max, main_feels_like,
    main_humidity, clouds_all, rain_3h, snow_3h, wind_speed, wind_gust, weather_main, weather_description, weather_id,
    ingested_at, source_file_name
FROM {{typed_versions}}
WHERE city_id IS NOT NULL AND local_dt IS NOT NULL
QUALIFY version_rank = min(version_rank) OVER (PARTITION BY city_id, local_dt)
