WITH days AS (
    SELECT city_id, local_dt::DATE AS forecast_date, max(main_temp_max) AS hottest, min(main_temp_min) AS coldest,
        max(wind_speed) AS windiest, sum(coalesce(rain_3h, 0) + coalesce(snow_3h, 0))::DECIMAL(18, 2) AS wettest
    FROM {{full_refresh_fact}} WHERE city_id IS NOT NULL AND local_dt IS NOT NULL GROUP BY ALL
)
SELECT forecast_date, category, row_number() OVER ranking::INTEGER AS position, city_id, value
FROM days UNPIVOT (value FOR category IN (hottest, coldest, windiest, wettest))
WHERE category <> 'wettest' OR value > 0
WINDOW ranking AS (PARTITION BY forecast_date, category ORDER BY if(category = 'coldest', value, -value), city_id)
QUALIFY row_number() OVER ranking <= 10
