WITH finals AS (
    SELECT *, count(DISTINCT attempt) OVER request AS attempts,
        CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status BETWEEN 400 AND 599 THEN 'bad_status'
            WHEN TRY_CAST(body AS JSON) IS NULL THEN 'invalid_json'
            WHEN json(TRY_CAST(body AS JSON))::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'empty'
            ELSE 'ok' END AS outcome
    FROM api_responses
    WINDOW request AS (PARTITION BY dag_run_id, location_id)
    QUALIFY row_number() OVER (request ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT dag_run_id, location_id, place, attempts, response_id, outcome, if(outcome = 'ok', body, NULL) AS body,
    bool_or(outcome <> 'ok') OVER (PARTITION BY dag_run_id) AS run_failed
FROM finals LEFT JOIN locations USING (location_id)
