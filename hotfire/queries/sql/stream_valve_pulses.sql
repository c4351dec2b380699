WITH readings AS {stream_archive_samples}
SELECT uid, start_pos, end_pos, duration_s, closed FROM {pulses_of_readings}
