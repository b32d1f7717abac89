SELECT response_id, dag_run_id,
    'weather/raw/dt=' || landing_date || '/'
        || if(json_type(body, '$.city.id') LIKE '%BIGINT', body ->> '$.city.id', 'unknown')
        || strftime(run_ts, '_%Y%m%d_%H%M%S_%f.json') AS object_key,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM {{fetch_payloads}} JOIN extract_runs USING (dag_run_id)
WHERE outcome = 'ok'
