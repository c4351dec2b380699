WITH runs AS (
    SELECT uid, test_mode, (dense_rank() OVER (ORDER BY test_mode) - 1)::INT AS mode_index,
        count(DISTINCT test_mode) OVER () AS levels
    FROM {run_dataset}
)
SELECT uid, mode_index, 'mode_' || test_mode AS mode_name,
    [place = mode_index FOR place IN range(levels)] AS mode_flags
FROM runs
