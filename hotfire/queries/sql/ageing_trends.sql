WITH points AS (
    SELECT factor, metric, x, y, if(y IS NULL, NULL, x) AS paired_x
    FROM (SELECT * FROM {run_dataset} UNION ALL BY NAME SELECT NULL AS uid)
        UNPIVOT INCLUDE NULLS (x FOR factor IN (cumulated_throughput, cumulated_on_time, cumulated_pulses))
        UNPIVOT INCLUDE NULLS (y FOR metric IN (thrust_mean, mfr_mean))
),
fits AS (
    SELECT factor, metric, count(y) AS n,
        if(min(paired_x) < max(paired_x), regr_slope(y, x), NULL) AS slope,
        avg(y) - slope * avg(paired_x) AS intercept,
        if(slope IS NOT NULL AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r2,
        min(x) AS x_min, max(x) AS x_max
    FROM points
    GROUP BY factor, metric
)
SELECT *,
    if(slope IS NULL, NULL, [intercept + slope * (x_min + (x_max - x_min) * i / 99) FOR i IN range(100)])
        AS line_y
FROM fits
