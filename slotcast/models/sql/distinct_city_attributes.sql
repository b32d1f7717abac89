SELECT DISTINCT city_id, city_name, city_population FROM {{latest_forecast}}
