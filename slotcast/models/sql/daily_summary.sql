-- Means are rounded in integer hundredths, because a mean taken as a double can fall on the wrong side of a half.
WITH sums AS (
    SELECT local_dt::DATE AS forecast_date, city_id, city_name, city_country,
        min(main_temp_min) AS temp_min, max(main_temp_max) AS temp_max,
        [sum(main_temp), sum(main_feels_like), sum(main_humidity::DECIMAL(22, 2)), sum(wind_speed),
            sum(clouds_all::DECIMAL(22, 2))] AS totals,
        [count(main_temp), count(main_feels_like), count(main_humidity), count(wind_speed), count(clouds_all)] AS counts,
        sum(rain_3h) AS rain, sum(snow_3h) AS snow, count(*) AS forecast_periods
    FROM {{latest_forecast}}
    GROUP BY ALL
), means AS (
    SELECT *, list_transform(totals, lambda total, i: TRY_CAST(
        (sign(total) * (((abs(total) * 200)::HUGEINT + counts[i]) // nullif(2 * counts[i], 0)))::DECIMAL(30, 0) * 0.01
        AS DECIMAL(18, 2))) AS mean
    FROM sums
)
SELECT forecast_date, city_id, city_name, city_country, temp_min, temp_max, mean[1] AS temp_avg,
    mean[2] AS feels_like_avg, mean[3] AS humidity_avg, mean[4] AS wind_speed_avg, mean[5] AS clouds_avg,
    TRY_CAST(coalesce(rain, 0) AS DECIMAL(18, 2)) AS total_rain,
    TRY_CAST(coalesce(snow, 0) AS DECIMAL(18, 2)) AS total_snow, forecast_periods
FROM means
