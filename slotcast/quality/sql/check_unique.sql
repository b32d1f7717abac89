SELECT model, city_id, count(*) AS occurrences
FROM (
    SELECT 'city_dimension' AS model, city_id FROM {{city_dimension}}
    UNION ALL SELECT 'current_conditions', city_id FROM {{current_conditions}}
    UNION ALL SELECT 'distinct_city_attributes', city_id FROM {{distinct_city_attributes}}
)
WHERE city_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
