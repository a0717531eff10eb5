WITH l AS (
    SELECT archive, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok,
           regexp_full_match(line, '\s*') AS blank
    FROM archive_lines
), f AS (
    SELECT archive,
           CASE WHEN starts_with(archive, 'api_opinions_') THEN 'api'
                WHEN starts_with(archive, 'bulk_cases_') THEN 'bulk' END AS feed,
           count(*) AS lines,
           count(*) FILTER (WHERE ok) AS ok_lines,
           count(*) FILTER (WHERE NOT ok AND blank) AS empty_lines,
           count(*) FILTER (WHERE NOT ok AND NOT blank) AS invalid_lines,
           arg_max(NOT ok AND NOT blank, line_no) AS last_line_invalid,
           list(line ORDER BY line_no) AS content
    FROM l
    GROUP BY archive
)
SELECT a.archive, a.feed, a.lines, a.ok_lines, a.empty_lines, a.invalid_lines, a.last_line_invalid,
       coalesce(list_sort(list(b.archive) FILTER (WHERE b.archive IS NOT NULL)), CAST([] AS VARCHAR[])) AS twins
FROM f AS a LEFT JOIN f AS b ON a.content = b.content AND a.archive <> b.archive
GROUP BY a.archive, a.feed, a.lines, a.ok_lines, a.empty_lines, a.invalid_lines, a.last_line_invalid
