SELECT year, source, count(*) AS case_count
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800
GROUP BY year, source
ORDER BY year, source ASC NULLS FIRST
