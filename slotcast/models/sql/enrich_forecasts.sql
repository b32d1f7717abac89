SELECT local_dt, city_id, city_name, city_country, main_temp, main_temp_min, main_temp_max, main_feels_like,
    main_humidity, wind_speed, wind_gust, clouds_all, rain_3h, snow_3h, weather_main, weather_description, weather_id,
    pop, temp_category, wind_category, precip_type
FROM {{labelled_forecasts}}
