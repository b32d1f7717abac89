SELECT DISTINCT ON (city_id) city_id, city_name, city_country, city_population, city_timezone, city_coord_lat,
    city_coord_lon
FROM {{latest_forecast}}
ORDER BY city_id, dt_utc DESC NULLS FIRST
