-- The staging rows that have a city and a time.
SELECT * FROM {{latest_forecast}} WHERE city_id IS NOT NULL AND dt_utc IS NOT NULL
