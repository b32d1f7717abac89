WITH entries AS (
    SELECT response_id, generate_subscripts(listed, 1)::INTEGER AS entry_no, unnest(listed) AS e, city AS c
    FROM (
        SELECT response_id, TRY_CAST(body AS JSON) -> '$.list[*]' AS listed, TRY_CAST(body AS JSON) -> '$.city' AS city
        FROM api_responses JOIN {{validate_payloads}} USING (response_id) WHERE error IS NULL
    )
), texts AS (
    SELECT response_id, entry_no, row_number() OVER (ORDER BY response_id, entry_no) AS line,
        e ->> '$.dt' AS dt, e ->> '$.visibility' AS visibility, e ->> '$.pop' AS pop,
        e ->> '$.dt_txt' AS dt_txt, e ->> '$.main.temp' AS main_temp, e ->> '$.main.feels_like' AS main_feels_like,
        e ->> '$.main.temp_min' AS main_temp_min, e ->> '$.main.temp_max' AS main_temp_max,
        e ->> '$.main.pressure' AS main_pressure, e ->> '$.main.sea_level' AS main_sea_level,
        e ->> '$.main.grnd_level' AS main_grnd_level, e ->> '$.main.humidity' AS main_humidity,
        e ->> '$.main.temp_kf' AS main_temp_kf, e ->> '$.main.dew_point' AS main_dew_point,
        e ->> '$.clouds.all' AS clouds_all, e ->> '$.wind.speed' AS wind_speed, e ->> '$.wind.deg' AS wind_deg,
        e ->> '$.wind.gust' AS wind_gust, e ->> '$.sys.pod' AS sys_pod, e ->> '$.rain.3h' AS rain_3h,
        e ->> '$.snow.3h' AS snow_3h, c ->> '$.id' AS city_id, c ->> '$.name' AS city_name,
        c ->> '$.country' AS city_country, c ->> '$.population' AS city_population,
        c ->> '$.timezone' AS city_timezone, c ->> '$.sunrise' AS city_sunrise, c ->> '$.sunset' AS city_sunset,
        c ->> '$.coord.lat' AS city_coord_lat, c ->> '$.coord.lon' AS city_coord_lon,
        e ->> '$.weather[0].id' AS weather_id, e ->> '$.weather[0].main' AS weather_main,
        e ->> '$.weather[0].description' AS weather_description, e ->> '$.weather[0].icon' AS weather_icon
    FROM entries
), numbers AS (
    SELECT if(
        regexp_full_match(COLUMNS(*)::VARCHAR, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE)),
        TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE), NULL)
    FROM texts
), integers AS (
    SELECT TRY_CAST(round_even(COLUMNS(*), 0) AS BIGINT) FROM numbers
)
SELECT t.response_id, t.entry_no, i.dt, i.visibility, n.pop, t.dt_txt, n.main_temp, n.main_feels_like, n.main_temp_min,
    n.main_temp_max, i.main_pressure, i.main_sea_level, i.main_grnd_level, i.main_humidity, n.main_temp_kf,
    n.main_dew_point, i.clouds_all, n.wind_speed, i.wind_deg, n.wind_gust, t.sys_pod, n.rain_3h, n.snow_3h, i.city_id,
    t.city_name, t.city_country, i.city_population, i.city_timezone, i.city_sunrise, i.city_sunset, n.city_coord_lat,
    n.city_coord_lon, i.weather_id, t.weather_main, t.weather_description, t.weather_icon
FROM texts AS t JOIN numbers AS n USING (line) JOIN integers AS i USING (line)
WHERE regexp_full_match(t.dt_txt, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    AND TRY_CAST(t.dt_txt AS TIMESTAMP) >= '0001-01-01'
