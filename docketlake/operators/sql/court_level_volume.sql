SELECT coalesce(f.court_level, 'unknown') AS court_level, c.year, count(*) AS case_count,
       count(DISTINCT c.court) AS courts
FROM case_metadata AS c
LEFT JOIN (SELECT DISTINCT ON (court_slug) court_slug, court_level FROM feed_courts) AS f ON f.court_slug = c.court
WHERE c.source = 'courtlistener' AND c.year IS NOT NULL AND c.year > 1800
GROUP BY 1, 2
ORDER BY court_level, year
