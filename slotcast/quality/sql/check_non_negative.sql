SELECT city_id, local_dt, wind_speed FROM {{full_refresh_fact}} WHERE wind_speed < 0
