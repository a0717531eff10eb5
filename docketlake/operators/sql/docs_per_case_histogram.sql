SELECT source, document_count, count(*) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM case_metadata
GROUP BY source, document_count
