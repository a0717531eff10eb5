WITH c AS (
    SELECT source, year, count(*) AS case_count
    FROM case_metadata WHERE year IS NOT NULL AND year > 1800
    GROUP BY source, year
)
SELECT source, year, case_count,
       CAST(sum(case_count) OVER w AS BIGINT) AS window_count,
       sum(case_count) OVER w / 5.0 AS window_mean
FROM c
WINDOW w AS (PARTITION BY source ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
