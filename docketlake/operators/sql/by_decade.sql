SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, source, count(*) AS case_count
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800
GROUP BY 1, source
ORDER BY decade, source ASC NULLS FIRST
