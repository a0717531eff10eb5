WITH pages AS (
    SELECT page_id, court, fetched_at, json_extract(body, '$.results') AS results
    FROM api_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AND court IN (SELECT court_slug FROM feed_courts WHERE listed)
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
    SELECT court, id,
           arg_max(page_id, (fetched_at, page_id, position)) AS page_id,
           arg_max(position, (fetched_at, page_id, position)) AS position,
           arg_max(rec, (fetched_at, page_id, position)) AS rec
    FROM keyed WHERE id IS NOT NULL
    GROUP BY court, id
), candidates AS (
    SELECT court, id, page_id, position, rec FROM latest
    UNION ALL
    SELECT court, id, page_id, position, rec FROM keyed WHERE id IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY court ORDER BY id ASC NULLS LAST, page_id, position) AS rank
    FROM candidates
    WHERE json_type(rec, '$.date_filed') = 'VARCHAR'
      AND substr(json_extract_string(rec, '$.date_filed'), 1, 10) BETWEEN '2014-01-01' AND '2024-12-31'
), fields AS (
    SELECT court,
           CASE WHEN NOT json_exists(rec, '$.id') THEN ''
                WHEN json_type(rec, '$.id') = 'NULL' THEN NULL
                ELSE json_extract_string(rec, '$.id') END AS case_id,
           CASE WHEN json_extract_string(rec, '$.date_created') = '' THEN NULL
                ELSE substr(json_extract_string(rec, '$.date_created'), 1, 10) END AS filing_date,
           CASE WHEN json_extract_string(rec, '$.date_filed') = '' THEN NULL
                ELSE substr(json_extract_string(rec, '$.date_filed'), 1, 10) END AS decision_date,
           CASE WHEN NOT json_exists(rec, '$.case_name') THEN ''
                WHEN json_type(rec, '$.case_name') = 'NULL' THEN NULL
                ELSE json_extract_string(rec, '$.case_name') END AS case_name
    FROM ranked
    WHERE rank <= 5000
), parts AS (
    SELECT *,
           regexp_extract(filing_date, '^\s*(\+?[0-9]+)\s*(?:-\s*(\+?[0-9]+)\s*(?:-.*)?)?$', 1) AS y,
           regexp_extract(filing_date, '^\s*(\+?[0-9]+)\s*(?:-\s*(\+?[0-9]+)\s*(?:-.*)?)?$', 2) AS m
    FROM fields
), ym AS (
    SELECT *, TRY_CAST(y AS INTEGER) AS yi, CASE WHEN m = '' THEN 1 ELSE TRY_CAST(m AS INTEGER) END AS mi
    FROM parts
)
SELECT case_id, court, 'federal' AS jurisdiction, filing_date, decision_date, case_name,
       1 AS document_count, 'courtlistener' AS source,
       CASE WHEN y <> '' AND yi IS NOT NULL AND mi IS NOT NULL THEN yi END AS year,
       CASE WHEN y <> '' AND yi IS NOT NULL AND mi IS NOT NULL THEN mi END AS month
FROM ym
