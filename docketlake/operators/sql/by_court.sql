SELECT court, jurisdiction, count(*) AS case_count, avg(document_count) AS avg_docs,
       count(DISTINCT year) AS years_active
FROM case_metadata
GROUP BY court, jurisdiction
ORDER BY case_count DESC, court ASC NULLS FIRST, jurisdiction ASC NULLS FIRST
