SELECT court, jurisdiction, year, count(*) AS case_count, CAST(sum(document_count) AS BIGINT) AS docs
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800 AND court IS NOT NULL AND court <> ''
GROUP BY court, jurisdiction, year
