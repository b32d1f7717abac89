SELECT model, city_id, key_time, count(*) AS occurrences
FROM (
    SELECT 'staging' AS model, city_id, dt_utc AS key_time FROM {{latest_forecast}}
    UNION ALL SELECT 'fact', city_id, local_dt FROM {{full_refresh_fact}}
    UNION ALL SELECT 'daily_summary', city_id, forecast_date::TIMESTAMP FROM {{daily_summary}}
)
GROUP BY ALL HAVING count(*) > 1
