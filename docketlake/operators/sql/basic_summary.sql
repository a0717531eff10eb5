SELECT 'total_records' AS metric, CAST(NULL AS VARCHAR) AS key, count(*) AS value FROM case_metadata
UNION ALL SELECT 'source', source, count(*) FROM case_metadata WHERE source IS NOT NULL GROUP BY source
UNION ALL SELECT 'jurisdiction', jurisdiction, count(*) FROM case_metadata WHERE jurisdiction IS NOT NULL GROUP BY jurisdiction
UNION ALL SELECT 'year_min', NULL, CAST(min(year) AS BIGINT) FROM case_metadata HAVING min(year) IS NOT NULL
UNION ALL SELECT 'year_max', NULL, CAST(max(year) AS BIGINT) FROM case_metadata HAVING max(year) IS NOT NULL
UNION ALL SELECT 'courts_represented', NULL, count(DISTINCT court) FROM case_metadata
