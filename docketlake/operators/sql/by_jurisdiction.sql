SELECT jurisdiction, count(*) AS case_count, CAST(sum(document_count) AS BIGINT) AS total_docs,
       count(DISTINCT court) AS court_count
FROM case_metadata
GROUP BY jurisdiction
ORDER BY case_count DESC, jurisdiction ASC NULLS FIRST
