WITH pages AS (
    SELECT page_id, court, json_extract(body, '$.results') AS results
    FROM api_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), arrays AS (
    SELECT page_id, court, results FROM pages WHERE json_type(results) = 'ARRAY'
), positions AS (
    SELECT page_id, court, results, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos
    FROM arrays
), records AS (
    SELECT page_id, court, CAST(pos AS INTEGER) AS position, json_extract(results, '$[' || pos || ']') AS rec
    FROM positions
), fields AS (
    SELECT page_id, position, court,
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
    FROM records
), parts AS (
    SELECT *,
           regexp_extract(filing_date, '^\s*(\+?[0-9]+)\s*(?:-\s*(\+?[0-9]+)\s*(?:-.*)?)?$', 1) AS y,
           regexp_extract(filing_date, '^\s*(\+?[0-9]+)\s*(?:-\s*(\+?[0-9]+)\s*(?:-.*)?)?$', 2) AS m
    FROM fields
), ym AS (
    SELECT *, TRY_CAST(y AS INTEGER) AS yi, CASE WHEN m = '' THEN 1 ELSE TRY_CAST(m AS INTEGER) END AS mi
    FROM parts
)
SELECT page_id, position, case_id, court, 'federal' AS jurisdiction, filing_date, decision_date, case_name,
       1 AS document_count, 'courtlistener' AS source,
       CASE WHEN y <> '' AND yi IS NOT NULL AND mi IS NOT NULL THEN yi END AS year,
       CASE WHEN y <> '' AND yi IS NOT NULL AND mi IS NOT NULL THEN mi END AS month
FROM ym
