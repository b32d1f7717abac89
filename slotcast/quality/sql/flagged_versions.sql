-- Typed raw rows, with a flag for each kind of staging row check that they break.
SELECT *,
    dt_utc IS NULL OR city_id IS NULL OR local_dt IS NULL OR city_name IS NULL OR city_country IS NULL
        OR main_temp IS NULL OR main_humidity IS NULL OR weather_main IS NULL OR ingested_at IS NULL AS has_null,
    (main_humidity NOT BETWEEN 0 AND 100 OR clouds_all NOT BETWEEN 0 AND 100 OR pop NOT BETWEEN 0 AND 1
        OR wind_deg NOT BETWEEN 0 AND 360) IS TRUE AS out_of_range,
    (sys_pod NOT IN ('d', 'n') OR weather_main NOT IN (
        SELECT unnest(accepted) FROM {{accepted_labels}} WHERE column_name = 'weather_main')) IS TRUE AS has_bad_label
FROM {{typed_versions}}
