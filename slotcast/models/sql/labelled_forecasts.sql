-- Staging with the three labels. Each band's upper edge, in °F or mph, stands beside its label.
SELECT *,
    CASE WHEN main_temp < 32 THEN 'freezing' WHEN main_temp < 55 THEN 'cold' WHEN main_temp < 70 THEN 'mild'
        WHEN main_temp < 85 THEN 'warm' ELSE 'hot' END AS temp_category,
    CASE WHEN wind_speed < 5 THEN 'calm' WHEN wind_speed < 15 THEN 'light' WHEN wind_speed < 25 THEN 'moderate'
        WHEN wind_speed < 40 THEN 'strong' ELSE 'storm' END AS wind_category,
    if(rain_3h > 0, if(snow_3h > 0, 'rain_and_snow', 'rain'), if(snow_3h > 0, 'snow', 'none')) AS precip_type
FROM {{latest_forecast}}
