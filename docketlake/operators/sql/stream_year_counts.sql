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
), latest AS (
    SELECT court, id, arg_max(rec, (fetched_at, page_id, position)) AS rec
    FROM keyed WHERE id IS NOT NULL
    GROUP BY court, id
)
SELECT court, CAST(substr(json_extract_string(rec, '$.date_filed'), 1, 4) AS INTEGER) AS filed_year, count(*) AS records
FROM latest
WHERE json_type(rec, '$.date_filed') = 'VARCHAR' AND regexp_matches(json_extract_string(rec, '$.date_filed'), '^[0-9]{4}')
GROUP BY 1, 2
