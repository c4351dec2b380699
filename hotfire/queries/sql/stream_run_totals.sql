WITH readings AS (
    SELECT *, if(ton = 1, thrust, NULL) AS t, if(ton = 1, mfr, NULL) AS m FROM {stream_archive_samples}
)
SELECT uid, count(*) AS n_rows,
    avg(t) AS thrust_mean, stddev_samp(t) AS thrust_std, min(t) AS thrust_min, max(t) AS thrust_max,
    avg(m) AS mfr_mean, stddev_samp(m) AS mfr_std, min(m) AS mfr_min, max(m) AS mfr_max,
    count(*) FILTER (ton = 1) / 100 AS on_time_test, count(*) FILTER (ton = 1) / count(*) AS duty_cycle,
    (epoch_us(max(measured_at)) - epoch_us(min(measured_at))) / 1e6 AS duration,
    count(*) FILTER (anomaly_code > 0) / 100 AS anomaly_duration
FROM readings
GROUP BY uid
