WITH staged AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2026-03-08'), (2, TIMESTAMP '2026-03-20'), (3, NULL)) AS builds (build, sees_before)
    JOIN {{typed_versions}} ON sees_before IS NULL OR ingested_at < sees_before
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY build, city_id, dt_utc)
), fact_1 AS (
    SELECT * FROM staged WHERE build = 1
), slice_2 AS (
    SELECT * FROM staged WHERE build = 2 AND ingested_at >= (SELECT coalesce(max(ingested_at), '1900-01-01') FROM fact_1)
), fact_2 AS (
    SELECT * FROM fact_1 ANTI JOIN slice_2 USING (city_id, local_dt) UNION ALL BY NAME SELECT * FROM slice_2
), slice_3 AS (
    SELECT * FROM staged WHERE build = 3 AND ingested_at >= (SELECT coalesce(max(ingested_at), '1900-01-01') FROM fact_2)
), fact_3 AS (
    SELECT * FROM fact_2 ANTI JOIN slice_3 USING (city_id, local_dt) UNION ALL BY NAME SELECT * FROM slice_3
)
SELECT local_dt, city_country, city_name, city_id, main_temp, main_temp_min, main_temp_max, main_feels_like,
    main_humidity, clouds_all, rain_3h, snow_3h, wind_speed, wind_gust, weather_main, weather_description, weather_id,
    ingested_at
FROM fact_3
