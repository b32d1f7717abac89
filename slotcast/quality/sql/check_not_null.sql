UNPIVOT (
    SELECT 'staging' AS model, count(*) - count(COLUMNS(['dt_utc', 'city_id', 'local_dt', 'city_name', 'city_country',
        'main_temp', 'main_humidity', 'weather_main', 'ingested_at'])) FROM {{latest_forecast}}
    UNION ALL BY NAME
    SELECT 'enriched' AS model, count(*) - count(COLUMNS(['city_id', 'local_dt', 'temp_category', 'wind_category',
        'precip_type'])) FROM {{enrich_forecasts}}
    UNION ALL BY NAME
    SELECT 'city_dimension' AS model, count(*) - count(COLUMNS(['city_id', 'city_name', 'city_country']))
    FROM {{city_dimension}}
    UNION ALL BY NAME
    SELECT 'daily_summary' AS model, count(*) - count(COLUMNS(['forecast_date', 'city_id', 'city_name', 'city_country']))
    FROM {{daily_summary}}
    UNION ALL BY NAME
    SELECT 'fact' AS model, count(*) - count(COLUMNS(['local_dt', 'city_id', 'city_name', 'city_country', 'main_temp',
        'main_humidity', 'wind_speed', 'weather_main', 'weather_id', 'ingested_at'])) FROM {{full_refresh_fact}}
    UNION ALL BY NAME
    SELECT 'current_conditions' AS model, count(*) - count(COLUMNS(['city_id', 'city_name', 'city_country', 'local_dt',
        'main_temp'])) FROM {{current_conditions}}
) ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures
