WITH grouped AS (
    SELECT {'metric': metric, 'test_mode': test_mode} AS grp, value
    FROM {run_dataset} UNPIVOT (value FOR metric IN (thrust_mean, mfr_mean))
)
SELECT * FROM {box_of_values}
