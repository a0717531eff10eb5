WITH l AS (
    SELECT line_id, archive, line_no, line,
           CASE WHEN starts_with(archive, 'api_opinions_') THEN 'api'
                WHEN starts_with(archive, 'bulk_cases_') THEN 'bulk' END AS feed,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
    FROM archive_lines
)
SELECT line_id, archive, line_no, feed,
       CASE WHEN is_object THEN 'ok' WHEN regexp_full_match(line, '\s*') THEN 'empty' ELSE 'invalid' END AS status,
       CASE WHEN is_object THEN json_extract_string(line, '$.id') END AS record_id,
       CASE WHEN is_object THEN json_extract_string(line, '$._ingested_at') END AS ingested_at
FROM l
