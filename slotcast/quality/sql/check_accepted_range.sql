SELECT * EXCLUDE (highest)
FROM (
    SELECT city_id, dt_utc, unnest(['main_humidity', 'clouds_all', 'pop', 'wind_deg']) AS column_name,
        unnest([main_humidity::DOUBLE, clouds_all, pop, wind_deg]) AS value, unnest([100, 100, 1, 360]) AS highest
    FROM {{latest_forecast}}
)
WHERE value NOT BETWEEN 0 AND highest
