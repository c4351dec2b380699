SELECT sn, split, count(*) AS n_runs, count(*) FILTER (anomalous) AS n_anomalous
FROM {run_dataset}
GROUP BY sn, split
