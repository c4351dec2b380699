WITH per_feature AS (
    SELECT uid, split, count(*) AS n_rows, min(pos) AS first_pos, max(pos) AS last_pos, place,
        avg(thrust) AS target, avg(value) AS mean
    FROM {feature_values}
    GROUP BY ALL
)
SELECT uid, split, n_rows, first_pos, last_pos, min(target) AS thrust_mean,
    list(mean ORDER BY place) AS feature_means
FROM per_feature
GROUP BY ALL
