SELECT source_file_ts::DATE AS landing_date, if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM {{finite_raw_forecasts}}
