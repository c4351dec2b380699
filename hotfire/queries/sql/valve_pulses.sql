WITH readings AS {clean_samples}
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY start_pos) AS pulse_no,
    start_pos, end_pos, n_rows, duration_s
FROM {pulses_of_readings}
