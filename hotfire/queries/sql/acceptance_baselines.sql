SELECT sn, count(*) AS n_runs,
    avg(thrust_mean) AS acceptance_thrust_mean, stddev_samp(thrust_mean) AS acceptance_thrust_std,
    if(regr_sxx(thrust_mean, test_id) > 0, regr_slope(thrust_mean, test_id), 0) AS acceptance_thrust_trend,
    avg(mfr_mean) AS acceptance_mfr_mean, stddev_samp(mfr_mean) AS acceptance_mfr_std,
    if(regr_sxx(mfr_mean, test_id) > 0, regr_slope(mfr_mean, test_id), 0) AS acceptance_mfr_trend
FROM {run_dataset}
WHERE split = 'test' AND test_id BETWEEN 1 AND 12
GROUP BY sn
