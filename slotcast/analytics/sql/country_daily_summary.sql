WITH days AS (
    SELECT city_id, local_dt::DATE AS forecast_date, bool_or(rain_3h > 0 OR snow_3h > 0) AS wet,
        min(main_temp_min) AS low, max(main_temp_max) AS high, avg(main_temp) AS mean
    FROM {{full_refresh_fact}} WHERE local_dt IS NOT NULL GROUP BY ALL
)
SELECT city_country, forecast_date, count(*) AS cities, count(*) FILTER (wet) AS wet_cities, min(low) AS temp_min,
    max(high) AS temp_max, weighted_avg(mean, if(city_population > 0, city_population, NULL)) AS weighted_temp
FROM days JOIN {{city_dimension}} USING (city_id)
GROUP BY 1, 2
