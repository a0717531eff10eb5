SELECT source, year, count(*) AS case_count
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800
GROUP BY source, year
ORDER BY source ASC NULLS FIRST, case_count DESC, year
