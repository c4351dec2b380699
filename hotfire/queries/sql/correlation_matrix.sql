WITH dataset AS {run_dataset},
heatmap AS (
    SELECT ['sn', 'test_pressure', 'anomaly_code', 'cumulated_throughput', 'cumulated_on_time',
        'cumulated_pulses', 'thrust_mean', 'thrust_std', 'thrust_min', 'thrust_max', 'thrust_median',
        'mfr_mean', 'mfr_std', 'mfr_min', 'mfr_max', 'mfr_median', 'on_time_test', 'pulses_count',
        'avg_pulse_duration', 'max_pulse_duration', 'min_pulse_duration', 'duty_cycle', 'duration',
        'anomaly_duration'] AS axis
)
SELECT variable_a, variable_b, n, r,
    coalesce(list_position(axis, variable_a) >= list_position(axis, variable_b), false) AS in_heatmap
FROM {correlations_of_dataset}, heatmap
