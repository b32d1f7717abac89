WITH matches AS (
    SELECT dt, main_temp, main_pressure, main_humidity, wind_speed, count(DISTINCT city_id) AS cities,
        if(cities = 1, arg_min({'id': city_id, 'name': city_name, 'country': city_country}, version_rank), NULL) AS city
    FROM {{ranked_versions}}
    WHERE city_id IS NOT NULL AND NOT isnan(main_temp) AND NOT isnan(wind_speed)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT source_file_name, dt, main_temp, coalesce(cities, 0) AS candidates, city.id AS city_id, city.name AS city_name,
    city.country AS city_country
FROM raw_forecasts LEFT JOIN matches USING (dt, main_temp, main_pressure, main_humidity, wind_speed)
WHERE raw_forecasts.city_id IS NULL
