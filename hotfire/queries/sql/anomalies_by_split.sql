SELECT split, count(*) FILTER (NOT anomalous) AS n_normal, count(*) FILTER (anomalous) AS n_anomalous
FROM {run_dataset}
GROUP BY split
