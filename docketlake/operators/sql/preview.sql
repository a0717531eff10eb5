SELECT CAST(row_number() OVER (ORDER BY source NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
                               case_id NULLS FIRST, court NULLS FIRST, jurisdiction NULLS FIRST,
                               filing_date NULLS FIRST, decision_date NULLS FIRST, case_name NULLS FIRST,
                               document_count NULLS FIRST) AS INTEGER) AS seq,
       case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month
FROM case_metadata
ORDER BY seq
LIMIT 5
