WITH old_fact AS (
    SELECT * EXCLUDE (pop) FROM {{typed_versions}}
    WHERE ingested_at < '2026-03-12'
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY city_id, dt_utc)
), slice AS (
    SELECT * FROM {{latest_forecast}}
    WHERE ingested_at >= (SELECT coalesce(max(ingested_at), '1900-01-01') FROM old_fact)
)
SELECT local_dt, city_country, city_name, city_id, main_temp, main_temp_min, main_temp_max, main_feels_like,
    main_humidity, clouds_all, rain_3h, snow_3h, wind_speed, wind_gust, weather_main, weather_description, weather_id,
    ingested_at, pop
FROM (SELECT * FROM old_fact ANTI JOIN slice USING (city_id, local_dt) UNION ALL BY NAME SELECT * FROM slice)
