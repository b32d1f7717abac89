WITH tries AS (
    SELECT unnest([1, 2, 3]) AS try_no
), answers AS (
    SELECT dag_run_id, location_id, attempt, response_id,
        http_status NOT BETWEEN 400 AND 599
            AND json(TRY_CAST(body AS JSON))::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') AS ok
    FROM api_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY dag_run_id, location_id, attempt)
), kept AS (
    -- Each location's first good answer. One that never gets any counts as answered after the last try.
    SELECT dag_run_id, coalesce(min(attempt) FILTER (ok), 4) AS answered_in,
        arg_min(response_id, attempt) FILTER (ok) AS response_id
    FROM answers GROUP BY dag_run_id, location_id
), counted AS (
    SELECT dag_run_id, try_no, count(*) FILTER (answered_in >= try_no) AS asked,
        count(*) FILTER (answered_in > try_no) AS failed, count(error) AS malformed, sum(flattened) AS flattened
    FROM extract_runs CROSS JOIN tries
    LEFT JOIN kept USING (dag_run_id)
    LEFT JOIN (SELECT response_id, error FROM {{validate_payloads}}) USING (response_id)
    LEFT JOIN (SELECT response_id, count(*) AS flattened FROM {{flatten_forecasts}} GROUP BY ALL) USING (response_id)
    GROUP BY ALL
)
SELECT dag_run_id, try_no, asked, failed,
    CASE WHEN failed > 0 THEN 'extract' WHEN asked = 0 OR malformed > 0 THEN 'transform' ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', coalesce(flattened, 0), 0)::BIGINT AS rows_loaded
FROM counted
WHERE try_no = 1 OR asked > 0
