-- Expects a table "scoped" with scope, name and value.
SELECT scope, name, count(value) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
    min(value) AS min_value, max(value) AS max_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr,
    CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness
FROM scoped
GROUP BY scope, name
