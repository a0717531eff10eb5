SELECT grouping(jurisdiction) = 0 AS by_jurisdiction, grouping(court) = 0 AS by_court, grouping(decade) = 0 AS by_decade,
       jurisdiction, court, decade,
       count(*) AS cases, coalesce(sum(document_count), 0)::BIGINT AS documents,
       count(DISTINCT nullif(named, '')) AS courts
FROM (SELECT DISTINCT *, (year // 10 * 10)::INT AS decade, court AS named FROM case_metadata WHERE year > 1800)
GROUP BY CUBE (jurisdiction, court, decade)
