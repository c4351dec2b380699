SELECT * EXCLUDE (uid, filename, anomaly_code, anomalous, vl1, vl2, vl3, anomaly_duration)
FROM {run_features}
WHERE NOT (split = 'test' AND test_id BETWEEN 1 AND 12)
