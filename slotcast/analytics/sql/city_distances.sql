-- The great-circle distance between every two cities that have a position, by the haversine formula.
WITH places AS (
    SELECT city_id, radians(city_coord_lat) AS lat, radians(city_coord_lon) AS lon
    FROM {{city_dimension}} WHERE abs(city_coord_lat) <= 90 AND abs(city_coord_lon) <= 180
)
SELECT a.city_id, b.city_id AS other_id,
    2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))
        AS km
FROM places AS a JOIN places AS b ON a.city_id <> b.city_id
