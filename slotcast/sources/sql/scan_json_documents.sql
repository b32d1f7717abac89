WITH files AS (
    SELECT path, TRY_CAST(content AS JSON) AS whole, if(json_type(whole) = 'ARRAY', whole -> '$[*]', [whole]) AS documents
    FROM json_files WHERE whole IS NOT NULL
)
SELECT path AS source_file, position::INTEGER AS position, TIMESTAMP '2026-03-22 08:00:00' AS loaded_at,
    CASE coalesce(json_type(document), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    if(json_type(document, '$.city.id') LIKE '%BIGINT', TRY_CAST(document ->> '$.city.id' AS BIGINT), NULL) AS city_id,
    if(json_type(document, '$.list') = 'ARRAY', json_array_length(document, '$.list')::BIGINT, NULL) AS entries
FROM (SELECT path, generate_subscripts(documents, 1) AS position, unnest(documents) AS document FROM files)
