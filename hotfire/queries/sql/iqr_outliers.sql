WITH quartiled AS (
    SELECT uid, signal, value,
        quantile_cont(value, 0.25) OVER (PARTITION BY uid, signal) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY uid, signal) AS q3
    FROM {clean_samples} UNPIVOT (value FOR signal IN (thrust, mfr))
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        if(value BETWEEN lower_fence AND upper_fence, NULL, value) AS outlier
    FROM quartiled
)
SELECT uid, signal, count(*) AS n, q1, q3, lower_fence, upper_fence,
    count(outlier) AS n_outliers, min(outlier) AS min_outlier, max(outlier) AS max_outlier
FROM fenced
GROUP BY ALL
