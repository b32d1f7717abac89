-- Raw with null in place of NaN and the infinities.
SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan', 'inf', '-inf'), NULL, COLUMNS(*))
FROM raw_forecasts
