WITH v AS (
    SELECT court, count(*) AS n FROM case_metadata WHERE court IS NOT NULL AND court <> '' GROUP BY court
)
SELECT lower(regexp_replace(trim(court, E' \t\n\r\x0b\x0c'), '\s+', ' ', 'g')) AS normal_form,
       list_sort(list(court)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v
GROUP BY 1
HAVING count(*) > 1
