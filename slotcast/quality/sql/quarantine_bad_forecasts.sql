SELECT city_id, dt_utc, main_temp, main_humidity, clouds_all, wind_speed, wind_deg, pop, weather_main, source_file_name,
    ingested_at, count(*) FILTER (is_bad) OVER slot AS quarantined, version_rank > min(version_rank) OVER slot AS fell_back
FROM (SELECT *, has_null OR out_of_range OR has_bad_label AS is_bad FROM {{flagged_versions}})
WINDOW slot AS (PARTITION BY city_id, dt_utc)
QUALIFY version_rank = min(version_rank) FILTER (NOT is_bad) OVER slot
