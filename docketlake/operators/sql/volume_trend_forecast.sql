WITH c AS (
    SELECT source, year, count(*) AS case_count
    FROM case_metadata WHERE year IS NOT NULL AND year > 1800
    GROUP BY source, year
), fit AS (
    SELECT source, regr_slope(case_count, year) AS slope, regr_intercept(case_count, year) AS intercept,
           max(year) AS latest
    FROM c GROUP BY source HAVING count(DISTINCT year) >= 2
)
SELECT source, CAST(latest + k AS INTEGER) AS year, intercept + slope * (latest + k) AS forecast, slope, intercept
FROM fit, (SELECT unnest([1, 2, 3]) AS k) ahead
