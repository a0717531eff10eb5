SELECT source, min(year) AS earliest_year, max(year) AS latest_year, count(*) AS total_records,
       count(DISTINCT year) AS years_with_data
FROM case_metadata
WHERE year IS NOT NULL AND year > 1800
GROUP BY source
ORDER BY source ASC NULLS FIRST
