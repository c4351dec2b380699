SELECT runs.* EXCLUDE (test_mode), mode_flags, baselines.* EXCLUDE (sn, n_runs),
    test_pressure * cumulated_throughput AS pressure_throughput_interaction,
    test_pressure * duty_cycle AS pressure_duty_interaction,
    cumulated_pulses * avg_pulse_duration AS pulses_duration_interaction,
    cumulated_throughput / nullif(cumulated_on_time + 1e-6, 0) AS throughput_per_hour,
    cumulated_pulses / nullif(cumulated_on_time + 1e-6, 0) AS pulses_per_hour
FROM {run_dataset} runs JOIN {mode_one_hot} USING (uid) LEFT JOIN {acceptance_baselines} baselines USING (sn)
