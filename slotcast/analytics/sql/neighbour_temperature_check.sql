WITH temps AS (SELECT city_id, dt_utc, main_temp FROM {{known_slots}} WHERE main_temp IS NOT NULL)
SELECT own.city_id, own.dt_utc, own.main_temp, count(*) AS neighbours,
    median(other.main_temp::DECIMAL(20, 3))::DOUBLE AS neighbour_median,
    abs(own.main_temp - median(other.main_temp::DECIMAL(20, 3))) > 15 AS suspect
FROM temps AS own
JOIN {{city_distances}} AS near ON near.city_id = own.city_id AND km <= 50
JOIN temps AS other ON other.city_id = near.other_id AND other.dt_utc = own.dt_utc
GROUP BY 1, 2, 3 HAVING count(*) >= 2
