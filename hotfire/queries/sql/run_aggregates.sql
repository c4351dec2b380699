WITH readings AS {clean_samples},
marked AS (
    SELECT uid, time_s, ton, anomaly_code, if(ton = 1, thrust, NULL) AS t, if(ton = 1, mfr, NULL) AS m,
        lag(ton) OVER (PARTITION BY uid ORDER BY pos) AS ton_before
    FROM readings
),
durations AS (
    SELECT uid, avg(duration_s) AS mean, max(duration_s) AS longest, min(duration_s) AS shortest
    FROM {pulses_of_readings}
    GROUP BY uid
)
SELECT uid,
    avg(t) AS thrust_mean, stddev_samp(t) AS thrust_std, min(t) AS thrust_min, max(t) AS thrust_max,
    median(t) AS thrust_median,
    avg(m) AS mfr_mean, stddev_samp(m) AS mfr_std, min(m) AS mfr_min, max(m) AS mfr_max,
    median(m) AS mfr_median,
    count(*) FILTER (ton = 1) / 100 AS on_time_test,
    count(*) FILTER (ton = 1 AND ton_before != 1) AS pulses_count,
    min(mean) AS avg_pulse_duration, min(longest) AS max_pulse_duration, min(shortest) AS min_pulse_duration,
    count(*) FILTER (ton = 1) / count(*) AS duty_cycle,
    max(time_s) - min(time_s) AS duration,
    count(*) FILTER (anomaly_code > 0) / 100 AS anomaly_duration
FROM marked LEFT JOIN durations USING (uid)
GROUP BY uid
