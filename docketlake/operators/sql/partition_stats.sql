WITH d AS (
    SELECT source, year, month, court, count(*) AS n
    FROM case_metadata
    GROUP BY case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month
)
SELECT source, year, month, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(DISTINCT court) AS courts
FROM d
GROUP BY source, year, month
