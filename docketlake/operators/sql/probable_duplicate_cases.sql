WITH k AS (
    SELECT source, court, decision_date,
           lower(regexp_replace(trim(case_name, E' \t\n\r\x0b\x0c'), '\s+', ' ', 'g')) AS name_key, case_id
    FROM case_metadata
    WHERE case_id IS NOT NULL AND case_id <> '' AND court IS NOT NULL AND court <> ''
      AND decision_date IS NOT NULL AND decision_date <> '' AND case_name IS NOT NULL AND case_name <> ''
)
SELECT source, court, decision_date, name_key, list_sort(list(DISTINCT case_id)) AS case_ids, count(*) AS rows
FROM k
GROUP BY source, court, decision_date, name_key
HAVING count(DISTINCT case_id) > 1
