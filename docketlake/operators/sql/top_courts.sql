SELECT court, jurisdiction, count(*) AS case_count, min(year) AS first_year, max(year) AS last_year
FROM case_metadata
WHERE court IS NOT NULL AND court <> ''
GROUP BY court, jurisdiction
ORDER BY case_count DESC, court, jurisdiction ASC NULLS FIRST
LIMIT 10
