WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY pos)
        - row_number() OVER (PARTITION BY uid, anomaly_code ORDER BY pos) AS island
    FROM {clean_samples}
)
SELECT uid, min(pos) AS start_pos, max(pos) AS last_pos, anomaly_code, count(*) / 100 AS duration_s,
    avg(thrust) FILTER (ton = 1) AS thrust_mean
FROM islands
WHERE anomaly_code > 0
GROUP BY uid, anomaly_code, island
