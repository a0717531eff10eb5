SELECT case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month,
       count(*) AS copies
FROM case_metadata
GROUP BY ALL
