WITH k AS (
    SELECT case_id, source, court FROM case_metadata
    WHERE case_id IS NOT NULL AND case_id <> '' AND source IN ('courtlistener', 'cap')
)
SELECT case_id,
       CAST(count(*) FILTER (WHERE source = 'courtlistener') AS BIGINT) AS api_rows,
       CAST(count(*) FILTER (WHERE source = 'cap') AS BIGINT) AS bulk_rows,
       coalesce(list_sort(list_distinct(list(court) FILTER (WHERE source = 'courtlistener' AND court IS NOT NULL))), CAST([] AS VARCHAR[])) AS api_courts,
       coalesce(list_sort(list_distinct(list(court) FILTER (WHERE source = 'cap' AND court IS NOT NULL))), CAST([] AS VARCHAR[])) AS bulk_courts
FROM k
GROUP BY case_id
HAVING count(*) FILTER (WHERE source = 'courtlistener') > 0 AND count(*) FILTER (WHERE source = 'cap') > 0
