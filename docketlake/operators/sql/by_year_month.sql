SELECT source, year, month, count(*) AS case_count, CAST(sum(document_count) AS BIGINT) AS docs
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800 AND month BETWEEN 1 AND 12
GROUP BY source, year, month
ORDER BY source ASC NULLS FIRST, year, month
