WITH labels AS (
    UNPIVOT (SELECT sys_pod, weather_main, temp_category, wind_category, precip_type FROM {{labelled_forecasts}})
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT model, column_name, value, count(*) AS occurrences
FROM labels JOIN {{accepted_labels}} USING (column_name)
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
