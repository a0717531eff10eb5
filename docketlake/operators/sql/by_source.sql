SELECT source, count(*) AS case_count
FROM case_metadata
GROUP BY source
ORDER BY case_count DESC, source ASC NULLS FIRST
