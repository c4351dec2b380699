SELECT uid, metric, split, value, test_pressure, cumulated_throughput, cumulated_on_time, cumulated_pulses
FROM {run_dataset} UNPIVOT (value FOR metric IN (thrust_mean, mfr_mean))
