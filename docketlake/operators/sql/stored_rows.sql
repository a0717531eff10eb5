SELECT case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month
FROM case_metadata
