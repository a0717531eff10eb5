WITH d AS (
    SELECT court,
           CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND filing_date NOT LIKE '0000%'
                THEN TRY_CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS f,
           CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND decision_date NOT LIKE '0000%'
                THEN TRY_CAST(try_strptime(decision_date, '%Y-%m-%d') AS DATE) END AS d
    FROM case_metadata WHERE source = 'courtlistener'
), l AS (
    SELECT court, date_diff('day', d, f) AS lag FROM d WHERE f IS NOT NULL AND d IS NOT NULL
)
SELECT court, count(*) AS rows, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       avg(lag) AS avg_lag, CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_rows
FROM l
GROUP BY court
