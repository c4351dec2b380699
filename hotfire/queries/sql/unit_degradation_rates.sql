WITH points AS (
    SELECT sn, metric, split, y, if(y IS NULL, NULL, cumulated_throughput) AS x
    FROM {run_dataset} UNPIVOT INCLUDE NULLS (y FOR metric IN (thrust_mean, mfr_mean))
)
SELECT sn, metric, split, count(y) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    if(slope IS NOT NULL AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r2
FROM points
GROUP BY sn, metric, split
