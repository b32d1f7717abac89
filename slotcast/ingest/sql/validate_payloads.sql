WITH checked AS (
    SELECT response_id, dag_run_id, TRY_CAST(body AS JSON) AS document,
        CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_array_length(document, '$.list'), 0) = 0 THEN 'bad_list'
            WHEN json_type(document, '$.city') IS DISTINCT FROM 'OBJECT' THEN 'bad_city' END AS error
    FROM api_responses
)
SELECT response_id, dag_run_id, error, if(error IS NULL, json_array_length(document, '$.list')::BIGINT, NULL) AS entries
FROM checked
