WITH pages AS (
    SELECT page_id, court, fetched_at, json_extract(body, '$.results') AS results
    FROM api_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), positions AS (
    SELECT page_id, court, fetched_at, results, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos
    FROM pages WHERE json_type(results) = 'ARRAY'
), records AS (
    SELECT page_id, court, fetched_at, CAST(pos AS INTEGER) AS position, json_extract(results, '$[' || pos || ']') AS rec
    FROM positions
), keyed AS (
    SELECT *,
           CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT)
                WHEN json_type(rec, '$.id') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(rec, '$.id'), '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END AS id
    FROM records
)
SELECT court, id,
       arg_max(page_id, (fetched_at, page_id, position)) AS page_id,
       arg_max(fetched_at, (fetched_at, page_id, position)) AS fetched_at,
       count(*) AS copies,
       arg_max(CASE WHEN json_type(rec, '$.case_name') IN ('OBJECT', 'ARRAY') THEN json_extract(rec, '$.case_name')::VARCHAR
                    ELSE json_extract_string(rec, '$.case_name') END, (fetched_at, page_id, position)) AS case_name,
       arg_max(CASE WHEN json_type(rec, '$.date_modified') IN ('OBJECT', 'ARRAY') THEN json_extract(rec, '$.date_modified')::VARCHAR
                    ELSE json_extract_string(rec, '$.date_modified') END, (fetched_at, page_id, position)) AS date_modified
FROM keyed
WHERE id IS NOT NULL
GROUP BY court, id
