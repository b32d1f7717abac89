SELECT DISTINCT * FROM raw_forecasts
