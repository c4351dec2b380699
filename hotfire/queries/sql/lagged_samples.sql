WITH runs AS (SELECT DISTINCT * FROM run_metadata),
lagged AS (
    SELECT uid, pos, ton,
        lag(thrust, 2) OVER run AS thrust_lag2, lag(thrust, 3) OVER run AS thrust_lag3,
        lag(thrust, 4) OVER run AS thrust_lag4, lag(thrust, 5) OVER run AS thrust_lag5,
        lag(thrust, 6) OVER run AS thrust_lag6, lag(thrust, 7) OVER run AS thrust_lag7,
        lag(thrust, 8) OVER run AS thrust_lag8, lag(thrust, 9) OVER run AS thrust_lag9,
        lag(thrust, 10) OVER run AS thrust_lag10,
        lag(ton, 3) OVER run AS ton_lag3, lag(ton, 5) OVER run AS ton_lag5, lag(mfr) OVER run AS mfr_lag1,
        list_avg(list(thrust) OVER recent) AS rolling_mean,
        list_stddev_pop(list(thrust) OVER recent) AS rolling_std,
        test_pressure AS pressure, cumulated_on_time AS on_time, cumulated_pulses AS pulses,
        lag(thrust) OVER run AS thrust_lag1, lag(ton) OVER run AS ton_lag1, lag(ton, 2) OVER run AS ton_lag2,
        lag(ton, 4) OVER run AS ton_lag4, cumulated_throughput AS throughput,
        (row_number() OVER run - 1) / count(*) OVER (PARTITION BY uid) AS time_progress,
        thrust, sn, pos - lag(pos, 10) OVER run AS history_span
    FROM {present_samples} JOIN runs USING (uid)
    WINDOW run AS (PARTITION BY uid ORDER BY pos),
        recent AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT uid, pos, sn, if(sn <= 12, 'train', 'test') AS split, * EXCLUDE (uid, pos, sn)
FROM lagged
WHERE isfinite(COLUMNS('^(thrust.*|ton|ton_lag[35]|mfr_lag1|pressure|on_time|pulses)$'))
