-- The labels that each column may hold.
SELECT * FROM (VALUES
    ('staging', 'sys_pod', ['d', 'n']),
    ('staging', 'weather_main', ['Ash', 'Clear', 'Clouds', 'Drizzle', 'Dust', 'Fog', 'Haze', 'Mist', 'Rain', 'Sand',
        'Smoke', 'Snow', 'Squall', 'Thunderstorm', 'Tornado']),
    ('enriched', 'temp_category', ['freezing', 'cold', 'mild', 'warm', 'hot']),
    ('enriched', 'wind_category', ['calm', 'light', 'moderate', 'strong', 'storm']),
    ('enriched', 'precip_type', ['none', 'rain', 'snow', 'rain_and_snow'])
) AS labels (model, column_name, accepted)
