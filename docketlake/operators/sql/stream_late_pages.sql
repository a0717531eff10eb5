WITH prev AS (
    SELECT fetch_run, court, page_no + 1 AS page_no, max(fetched_at) AS prev_at
    FROM api_pages
    GROUP BY fetch_run, court, page_no
), lags AS (
    SELECT p.page_id, p.fetch_run, p.court, p.page_no,
           CAST(floor(date_diff('microsecond', q.prev_at, p.fetched_at) / 1000000.0) AS BIGINT) AS lag_seconds
    FROM api_pages AS p
    JOIN prev AS q ON q.fetch_run = p.fetch_run AND q.court = p.court AND q.page_no = p.page_no
    WHERE p.page_no > 1
)
SELECT page_id, fetch_run, court, page_no, lag_seconds FROM lags WHERE lag_seconds > 3600
