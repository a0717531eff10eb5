WITH blanks AS (
    SELECT 'case_id' AS field, 0 AS pos, count(*) AS total_records,
           count(*) FILTER (WHERE case_id IS NULL OR case_id = '') AS null_count FROM case_metadata
    UNION ALL SELECT 'court', 1, count(*), count(*) FILTER (WHERE court IS NULL OR court = '') FROM case_metadata
    UNION ALL SELECT 'jurisdiction', 2, count(*), count(*) FILTER (WHERE jurisdiction IS NULL OR jurisdiction = '') FROM case_metadata
    UNION ALL SELECT 'filing_date', 3, count(*), count(*) FILTER (WHERE filing_date IS NULL OR filing_date = '') FROM case_metadata
    UNION ALL SELECT 'decision_date', 4, count(*), count(*) FILTER (WHERE decision_date IS NULL OR decision_date = '') FROM case_metadata
    UNION ALL SELECT 'case_name', 5, count(*), count(*) FILTER (WHERE case_name IS NULL OR case_name = '') FROM case_metadata
    UNION ALL SELECT 'document_count', 6, count(*), count(*) FILTER (WHERE document_count IS NULL) FROM case_metadata
    UNION ALL SELECT 'source', 7, count(*), count(*) FILTER (WHERE source IS NULL OR source = '') FROM case_metadata
    UNION ALL SELECT 'year', 8, count(*), count(*) FILTER (WHERE year IS NULL) FROM case_metadata
    UNION ALL SELECT 'month', 9, count(*), count(*) FILTER (WHERE month IS NULL) FROM case_metadata
), parts AS (
    SELECT field, pos, CAST(total_records AS BIGINT) AS total_records,
           CAST(total_records - null_count AS BIGINT) AS complete_count, CAST(null_count AS BIGINT) AS null_count,
           CAST(10000 * (total_records - null_count) AS HUGEINT) AS n
    FROM blanks
), rounded AS (
    SELECT *, CASE WHEN total_records = 0 THEN 0
                   ELSE n // total_records
                        + CASE WHEN 2 * (n % total_records) > total_records THEN 1
                               WHEN 2 * (n % total_records) = total_records AND (n // total_records) % 2 = 1 THEN 1
                               ELSE 0 END END AS q
    FROM parts
)
SELECT field, total_records, complete_count, null_count, CAST(q AS DOUBLE) / 100 AS completeness_pct
FROM rounded
ORDER BY completeness_pct, pos
