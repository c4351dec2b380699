WITH present AS (
    SELECT * REPLACE (
        if(isfinite(test_pressure), test_pressure, NULL) AS test_pressure,
        if(isfinite(cumulated_throughput), cumulated_throughput, NULL) AS cumulated_throughput,
        if(isfinite(cumulated_on_time), cumulated_on_time, NULL) AS cumulated_on_time,
        if(isfinite(cumulated_pulses), cumulated_pulses, NULL) AS cumulated_pulses)
    FROM run_metadata
)
SELECT * REPLACE (
        coalesce(test_pressure, median(test_pressure) OVER (), 0) AS test_pressure,
        coalesce(test_mode, 'unknown') AS test_mode,
        coalesce(vl1, false) AS vl1,
        coalesce(vl2, false) AS vl2,
        coalesce(vl3, false) AS vl3,
        coalesce(anomalous, false) AS anomalous,
        if(isfinite(anomaly_code), anomaly_code, 0) AS anomaly_code,
        coalesce(cumulated_throughput, median(cumulated_throughput) OVER (), 0) AS cumulated_throughput,
        coalesce(cumulated_on_time, median(cumulated_on_time) OVER (), 0) AS cumulated_on_time,
        coalesce(cumulated_pulses, median(cumulated_pulses) OVER (), 0) AS cumulated_pulses),
    if(sn BETWEEN 1 AND 12, 'train', 'test') AS split
FROM present
