WITH grouped AS (
    SELECT {'variable': variable, 'split': split} AS grp, value
    FROM {run_dataset} UNPIVOT (value FOR variable IN (
        thrust_mean, mfr_mean, test_pressure, cumulated_throughput, cumulated_on_time, cumulated_pulses))
)
SELECT * FROM {box_of_values}
