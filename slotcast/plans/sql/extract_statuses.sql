-- Each run with its number of final answers, and whether they can be transformed.
SELECT run.*, count(response_id) AS answers,
    CASE WHEN answers = 0 THEN 'empty' WHEN bool_or(run_failed) THEN 'extract_failed'
        WHEN count(error) > 0 THEN 'transform_failed' ELSE 'loaded' END AS status
FROM extract_runs AS run
LEFT JOIN {{fetch_payloads}} USING (dag_run_id)
LEFT JOIN (SELECT response_id, error FROM {{validate_payloads}}) USING (response_id)
GROUP BY run.dag_run_id, run_type, run_ts, landing_date
