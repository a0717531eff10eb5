WITH c AS (
    SELECT source, year, count(*) AS case_count
    FROM case_metadata WHERE year IS NOT NULL AND year > 1800
    GROUP BY source, year
)
SELECT c.source, c.year, c.case_count, coalesce(p.case_count, 0) AS prev_count,
       c.case_count - coalesce(p.case_count, 0) AS change,
       CASE WHEN coalesce(p.case_count, 0) = 0 THEN NULL
            ELSE 100.0 * (c.case_count - p.case_count) / p.case_count END AS pct_change
FROM c LEFT JOIN c AS p ON p.source IS NOT DISTINCT FROM c.source AND p.year = c.year - 1
