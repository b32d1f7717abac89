WITH cells AS (
    SELECT city_id, dt_utc, lead_day, unnest(['main_temp', 'main_humidity', 'wind_speed']) AS measure,
        unnest([main_temp::DECIMAL(22, 2), main_humidity, wind_speed]) AS value
    FROM {{forecasts_by_lead}}
), errors AS (
    SELECT measure, early.lead_day, early.value - final.value AS error
    FROM cells AS early JOIN cells AS final USING (city_id, dt_utc, measure)
    WHERE early.lead_day > 0 AND final.lead_day = 0
)
SELECT measure, lead_day, count(*) AS pairs, sum(error)::DOUBLE / count(*) AS bias,
    sum(abs(error))::DOUBLE / count(*) AS mae, sqrt(sum((error * 100)::DOUBLE ** 2) / count(*)) / 100 AS rmse
FROM errors WHERE error IS NOT NULL GROUP BY ALL
