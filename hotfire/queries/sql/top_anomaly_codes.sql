SELECT row_number() OVER (ORDER BY count(*) DESC, anomaly_code)::INT AS rank_no, anomaly_code,
    count(*) AS n_runs
FROM {run_dataset}
WHERE anomaly_code > 0
GROUP BY anomaly_code
QUALIFY rank_no <= 10
