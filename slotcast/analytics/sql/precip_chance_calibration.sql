WITH leads AS {{forecasts_by_lead}}, pairs AS (
    SELECT early.lead_day, early.pop, if(final.precip_type = 'none', 0, 1) AS wet
    FROM leads AS early JOIN leads AS final USING (city_id, dt_utc)
    WHERE early.lead_day > 0 AND final.lead_day = 0 AND early.pop BETWEEN 0 AND 1
)
SELECT lead_day, least(floor(pop * 10), 9)::INTEGER AS bin, count(*) AS pairs,
    sum(pop)::DOUBLE / count(*) AS mean_pop, sum(wet) / count(*) AS wet_share,
    sum((pop - wet) * (pop - wet))::DOUBLE / count(*) AS brier
FROM pairs GROUP BY ALL
