WITH d AS (
    SELECT source, case_id, count(*) AS n
    FROM case_metadata
    WHERE case_id IS NOT NULL AND case_id <> ''
    GROUP BY case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month
)
SELECT source, case_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM d
GROUP BY source, case_id
HAVING sum(n) > 1
