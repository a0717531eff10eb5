SELECT jurisdiction, source, count(*) AS records, count(DISTINCT court) AS unique_courts,
       CAST((200 * sum(document_count) + count(document_count)) // (2 * count(document_count)) AS DOUBLE) / 100
           AS avg_docs_per_case,
       CAST(count(*) FILTER (WHERE decision_date IS NULL OR decision_date = '') AS BIGINT) AS missing_decision_date
FROM case_metadata
GROUP BY jurisdiction, source
ORDER BY records DESC, jurisdiction ASC NULLS FIRST, source ASC NULLS FIRST
