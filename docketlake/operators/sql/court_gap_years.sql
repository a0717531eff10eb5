WITH y AS (
    SELECT DISTINCT court, jurisdiction, year FROM case_metadata
    WHERE year IS NOT NULL AND year > 1800 AND court IS NOT NULL AND court <> ''
), g AS (
    SELECT *, year - lag(year) OVER (PARTITION BY court, jurisdiction ORDER BY year) - 1 AS gap FROM y
)
SELECT court, jurisdiction, min(year) AS first_year, max(year) AS last_year, count(*) AS active_years,
       CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS missing_years,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g
GROUP BY court, jurisdiction
