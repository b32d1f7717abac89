-- Raw rows with staging's types, all their lineage and their place in version order.
SELECT
    CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(dt * 1000000) END AS dt_utc,
    CASE WHEN regexp_full_match(dt_txt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND dt_txt >= '0001'
        THEN TRY_CAST(dt_txt AS TIMESTAMP) END AS local_dt,
    CASE WHEN city_sunrise BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(city_sunrise * 1000000) END
        AS city_sunrise,
    CASE WHEN city_sunset BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(city_sunset * 1000000) END
        AS city_sunset,
    TRY_CAST(COLUMNS('^(pop|main_temp.*|main_feels_like|wind_speed|wind_gust|.*_3h)$')::VARCHAR AS DECIMAL(18, 2)),
    TRY_CAST(COLUMNS('^city_coord_')::VARCHAR AS DECIMAL(9, 6)),
    trim(COLUMNS('^(sys_pod|city_name|city_country|weather_main|weather_description|weather_icon)$'), ' '),
    visibility, main_pressure, main_sea_level, main_grnd_level, main_humidity, clouds_all, wind_deg, city_id,
    city_population, city_timezone, weather_id, source_file_name, source_file_ts, ingested_at, dag_run_id, version_rank
FROM {{ranked_versions}}
