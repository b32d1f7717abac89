SELECT as_of, city_id, dt_utc, main_temp, main_humidity, wind_speed, pop, rain_3h, snow_3h, weather_main, ingested_at
FROM (SELECT unnest(['2026-03-06', '2026-03-12', '2026-03-16', '2026-03-22'])::TIMESTAMP AS as_of)
JOIN {{typed_versions}} ON ingested_at <= as_of AND dt_utc >= as_of AND city_id IS NOT NULL
QUALIFY version_rank = min(version_rank) OVER (PARTITION BY as_of, city_id, dt_utc)
