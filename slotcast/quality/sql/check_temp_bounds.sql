SELECT city_id, local_dt, main_temp, main_temp_min, main_temp_max
FROM {{full_refresh_fact}}
WHERE main_temp NOT BETWEEN main_temp_min AND main_temp_max
