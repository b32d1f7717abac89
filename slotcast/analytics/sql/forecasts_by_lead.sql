SELECT DISTINCT ON (city_id, dt_utc, lead_day) city_id, dt_utc,
    ((epoch_us(dt_utc) - epoch_us(source_file_ts)) // 86400000000)::INTEGER AS lead_day, source_file_ts, main_temp,
    main_humidity, clouds_all, wind_speed, pop, sys_pod,
    ['none', 'rain', 'snow', 'rain_and_snow'][1 + if(rain_3h > 0, 1, 0) + if(snow_3h > 0, 2, 0)] AS precip_type
FROM {{typed_versions}}
WHERE city_id IS NOT NULL AND source_file_ts <= dt_utc
ORDER BY city_id, dt_utc, lead_day, source_file_ts DESC, version_rank
