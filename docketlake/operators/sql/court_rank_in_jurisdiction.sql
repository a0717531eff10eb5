WITH c AS (
    SELECT jurisdiction, court, count(*) AS case_count FROM case_metadata GROUP BY jurisdiction, court
), t AS (
    SELECT *, sum(case_count) OVER (PARTITION BY jurisdiction) AS total FROM c
)
SELECT jurisdiction, court, case_count,
       CAST(rank() OVER (PARTITION BY jurisdiction ORDER BY case_count DESC) AS INTEGER) AS rank,
       case_count / total AS share
FROM t
WHERE court IS NOT NULL AND court <> ''
