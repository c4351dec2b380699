WITH grouped AS (
    SELECT {'variable': variable, 'split': split} AS grp, 30 AS bins, value
    FROM {run_dataset}
        UNPIVOT (value FOR variable IN (test_pressure, cumulated_throughput, thrust_mean, mfr_mean))
)
SELECT * FROM {histogram_of_values}
