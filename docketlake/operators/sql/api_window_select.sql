WITH pages AS (
    SELECT page_id, court, json_extract(body, '$.results') AS results
    FROM api_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND court IN (SELECT court_slug FROM feed_courts WHERE listed)
), positions AS (
    SELECT page_id, court, results, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos
    FROM pages WHERE json_type(results) = 'ARRAY'
), records AS (
    SELECT page_id, court, CAST(pos AS INTEGER) AS position, json_extract(results, '$[' || pos || ']') AS rec
    FROM positions
), keyed AS (
    SELECT page_id, position, court,
           CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT)
                WHEN json_type(rec, '$.id') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(rec, '$.id'), '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(trim(json_extract_string(rec, '$.id')) AS BIGINT) END AS id,
           CASE WHEN json_type(rec, '$.date_filed') = 'VARCHAR' THEN json_extract_string(rec, '$.date_filed') END AS date_filed
    FROM records
), ranked AS (
    SELECT page_id, position, court, id,
           CAST(row_number() OVER (PARTITION BY court ORDER BY id ASC NULLS LAST, page_id, position) AS INTEGER) AS rank
    FROM keyed
    WHERE date_filed IS NOT NULL AND substr(date_filed, 1, 10) BETWEEN '2014-01-01' AND '2024-12-31'
)
SELECT page_id, position, court, id, rank FROM ranked WHERE rank <= 5000
