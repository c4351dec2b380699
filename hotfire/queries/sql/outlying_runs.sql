SELECT metric, test_pressure, uid, sn, value,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (FROM {run_dataset} UNPIVOT (value FOR metric IN (thrust_mean, mfr_mean)))
    JOIN {box_by_pressure} USING (metric, test_pressure)
WHERE value < lower_fence OR value > upper_fence
