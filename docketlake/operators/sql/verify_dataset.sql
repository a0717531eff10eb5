SELECT 'row_count' AS metric, CAST(NULL AS VARCHAR) AS key, count(*) AS value FROM case_metadata
UNION ALL SELECT 'by_source', source, count(*) FROM case_metadata WHERE source IS NOT NULL GROUP BY source
UNION ALL SELECT 'by_jurisdiction', jurisdiction, count(*) FROM case_metadata WHERE jurisdiction IS NOT NULL GROUP BY jurisdiction
UNION ALL SELECT 'min_year', NULL, CAST(min(year) AS BIGINT) FROM case_metadata
UNION ALL SELECT 'max_year', NULL, CAST(max(year) AS BIGINT) FROM case_metadata
UNION ALL SELECT 'distinct_courts', NULL, count(DISTINCT court) FROM case_metadata
