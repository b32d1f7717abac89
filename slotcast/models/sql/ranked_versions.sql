-- Raw rows with their place in version order; 1 is the newest.
SELECT *, row_number() OVER (
    ORDER BY ingested_at DESC NULLS LAST, source_file_name DESC NULLS FIRST,
        dt DESC, visibility DESC, pop DESC, dt_txt DESC, main_temp DESC, main_feels_like DESC, main_temp_min DESC,
        main_temp_max DESC, main_pressure DESC, main_sea_level DESC, main_grnd_level DESC, main_humidity DESC,
        main_temp_kf DESC, main_dew_point DESC, clouds_all DESC, wind_speed DESC, wind_deg DESC, wind_gust DESC,
        sys_pod DESC, rain_3h DESC, snow_3h DESC, city_id DESC, city_name DESC, city_country DESC,
        city_population DESC, city_timezone DESC, city_sunrise DESC, city_sunset DESC, city_coord_lat DESC,
        city_coord_lon DESC, weather_id DESC, weather_main DESC, weather_description DESC, weather_icon DESC,
        source_file_ts DESC, dag_run_id DESC
) AS version_rank
FROM raw_forecasts
