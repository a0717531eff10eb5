SELECT source,
       CASE WHEN filing_date IS NULL THEN 'null'
            WHEN filing_date = '' THEN 'empty'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'full'
            WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}') THEN 'year_month'
            WHEN regexp_full_match(filing_date, '[0-9]{4}') THEN 'year'
            ELSE 'other' END AS form,
       count(*) AS row_count,
       CAST(count(*) FILTER (WHERE year = 0) AS BIGINT) AS zero_year,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(count(*) FILTER (WHERE month IS NOT NULL AND month <> 0 AND (month < 1 OR month > 12)) AS BIGINT) AS month_out_of_range
FROM case_metadata
GROUP BY 1, 2
