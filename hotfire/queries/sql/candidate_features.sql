SELECT * EXCLUDE (history_span) FROM {lagged_samples} WHERE isfinite(COLUMNS('ton_lag|throughput'))
