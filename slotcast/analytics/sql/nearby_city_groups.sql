WITH RECURSIVE cities AS (SELECT * FROM {{city_dimension}} WHERE city_id IS NOT NULL),
links AS MATERIALIZED (SELECT * FROM {{city_distances}} WHERE km <= 25),
reached (origin, city_id) AS (
    SELECT city_id, city_id FROM cities
    UNION SELECT origin, other_id FROM reached JOIN links USING (city_id)
)
SELECT origin AS city_id, min(cities.city_id) AS group_id, count(*) AS group_size,
    coalesce(sum(city_population), 0)::BIGINT AS group_population
FROM reached JOIN cities USING (city_id)
GROUP BY origin
