WITH dated AS (
  SELECT * REPLACE (
    CASE WHEN filing_date = '' THEN NULL WHEN regexp_full_match(filing_date, '[0-9]{4}') THEN filing_date || '-01-01'
         WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}') THEN filing_date || '-01' ELSE filing_date END AS filing_date,
    CASE WHEN decision_date = '' THEN NULL WHEN regexp_full_match(decision_date, '[0-9]{4}') THEN decision_date || '-01-01'
         WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}') THEN decision_date || '-01' ELSE decision_date END AS decision_date)
  FROM case_metadata
), days AS (
  SELECT *,
    CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND filing_date >= '0001' THEN try_cast(filing_date AS DATE) END AS filed,
    CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND decision_date >= '0001' THEN try_cast(decision_date AS DATE) END AS decided
  FROM dated
), kept AS (
  SELECT DISTINCT case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source,
         year(filed)::INT AS year, month(filed)::INT AS month, filed, decided
  FROM days
), counted AS (SELECT *, count(*) OVER (PARTITION BY source, case_id) AS same_id FROM kept)
SELECT case_id, court, jurisdiction, filing_date, decision_date, case_name, document_count, source, year, month,
  list_filter([
    CASE WHEN coalesce(case_id, '') = '' OR same_id > 1 THEN 'case_id' END,
    CASE WHEN court IS NULL THEN 'court' END,
    CASE WHEN decision_date IS NOT NULL AND decided IS NULL THEN 'decision_date' END,
    CASE WHEN document_count < 1 THEN 'document_count' END,
    CASE WHEN filing_date IS NOT NULL AND filed IS NULL THEN 'filing_date' END,
    CASE WHEN jurisdiction IS NULL OR jurisdiction NOT IN ('federal', 'state') THEN 'jurisdiction' END,
    CASE WHEN source IS NULL OR source NOT IN ('courtlistener', 'cap') THEN 'source' END], lambda x: x IS NOT NULL) AS problems
FROM counted
