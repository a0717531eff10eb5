WITH d AS (
    SELECT DISTINCT filing_date FROM case_metadata
), p AS (
    SELECT filing_date, string_split(trim(filing_date, E' \t\n\r\x0b\x0c'), '-') AS parts
    FROM d
), v AS (
    SELECT filing_date,
           CASE WHEN regexp_full_match(parts[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(parts[1]) AS INTEGER) END AS y,
           CASE WHEN len(parts) = 1 THEN 1
                WHEN regexp_full_match(parts[2], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(parts[2]) AS INTEGER) END AS m
    FROM p
)
SELECT filing_date,
       CASE WHEN filing_date IS NOT NULL AND trim(filing_date, E' \t\n\r\x0b\x0c') <> '' AND y IS NOT NULL AND m IS NOT NULL THEN y END AS year,
       CASE WHEN filing_date IS NOT NULL AND trim(filing_date, E' \t\n\r\x0b\x0c') <> '' AND y IS NOT NULL AND m IS NOT NULL THEN m END AS month
FROM v
