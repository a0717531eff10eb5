WITH c AS (
    SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, source, court, count(*) AS case_count
    FROM case_metadata
    WHERE year IS NOT NULL AND year > 1800 AND court IS NOT NULL AND court <> ''
    GROUP BY 1, source, court
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY decade, source ORDER BY case_count DESC, court) AS INTEGER)
                  AS position
    FROM c
)
SELECT decade, source, position, court, case_count FROM r WHERE position <= 3
