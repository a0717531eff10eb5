SELECT nullif(case_id, '') AS case_id, nullif(court, '') AS court, nullif(jurisdiction, '') AS jurisdiction,
       nullif(filing_date, '') AS filing_date, nullif(decision_date, '') AS decision_date,
       nullif(case_name, '') AS case_name, document_count, nullif(source, '') AS source, year, month
FROM case_metadata
