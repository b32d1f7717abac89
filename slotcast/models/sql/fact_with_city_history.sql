SELECT slot.city_id, dt_utc, main_temp, history.city_name, history.city_population, valid_from,
    CASE WHEN valid_from IS NOT NULL THEN valid_to IS NULL END AS is_current
FROM {{known_slots}} AS slot
ASOF LEFT JOIN {{snapshot_city_history}} AS history ON slot.city_id = history.city_id AND dt_utc >= valid_from
