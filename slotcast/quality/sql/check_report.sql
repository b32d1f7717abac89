WITH counted (model, check_type, column_names, failures) AS (
    SELECT model, 'not_null', column_name, failures FROM {{check_not_null}}
    UNION ALL
    SELECT model, 'unique', 'city_id', count(occurrences)
    FROM (VALUES ('city_dimension'), ('current_conditions')) AS checks (model)
    LEFT JOIN {{check_unique}} USING (model) GROUP BY model
    UNION ALL
    SELECT model, 'unique_combination', 'city_id,' || time_column, count(occurrences)
    FROM (VALUES ('staging', 'dt_utc'), ('fact', 'local_dt'), ('daily_summary', 'forecast_date'))
        AS checks (model, time_column)
    LEFT JOIN {{check_unique_combination}} USING (model) GROUP BY model, time_column
    UNION ALL
    SELECT model, 'accepted_values', column_name, count(occurrences)
    FROM {{accepted_labels}} LEFT JOIN {{check_accepted_values}} USING (model, column_name) GROUP BY model, column_name
    UNION ALL
    SELECT 'staging', 'accepted_range', column_name, count(value)
    FROM (VALUES ('main_humidity'), ('clouds_all'), ('pop'), ('wind_deg')) AS checks (column_name)
    LEFT JOIN {{check_accepted_range}} USING (column_name) GROUP BY column_name
    UNION ALL
    SELECT 'fact', 'relationships', 'city_id', count(city_id)
    FROM {{full_refresh_fact}} ANTI JOIN {{city_dimension}} USING (city_id)
    UNION ALL
    SELECT 'fact', 'non_negative', 'wind_speed', count(*) FROM {{check_non_negative}}
    UNION ALL
    SELECT 'fact', 'temp_bounds', 'main_temp', count(*) FROM {{check_temp_bounds}}
)
SELECT model, check_type, column_names, if(check_type = 'non_negative', 'warn', 'error') AS severity, failures,
    if(failures = 0, 'pass', severity) AS status
FROM counted
