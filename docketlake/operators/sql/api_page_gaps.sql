WITH p AS (
    SELECT fetch_run, court, page_no, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM api_pages
), s AS (
    SELECT fetch_run, court, count(*) AS pages_saved, count(DISTINCT page_no) AS distinct_pages,
           max(page_no) AS max_page_no, list(DISTINCT page_no) AS pages,
           coalesce(bool_or(CASE WHEN is_object THEN json_type(body, '$.next') = 'NULL' ELSE false END), false)
               AS last_page_seen,
           count(*) FILTER (WHERE NOT is_object) AS unreadable_pages
    FROM p
    GROUP BY fetch_run, court
)
SELECT fetch_run, court, pages_saved, distinct_pages, max_page_no,
       CAST(list_sort(list_filter(range(1, max_page_no + 1), lambda x: NOT list_contains(pages, x))) AS INTEGER[])
           AS missing_pages,
       last_page_seen, unreadable_pages
FROM s
