WITH dataset AS {run_dataset},
grouped AS (
    SELECT {'metric': metric} AS grp, 50 AS bins, value
    FROM dataset UNPIVOT (value FOR metric IN (thrust_mean, mfr_mean))
)
SELECT bars.*, median, std, skewness
FROM {histogram_of_values} bars JOIN {summary_of_dataset} ON metric = variable AND scope = 'all'
