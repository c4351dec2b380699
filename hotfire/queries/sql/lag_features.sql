SELECT * EXCLUDE (thrust_lag1, ton_lag1, ton_lag2, ton_lag4, throughput, time_progress, history_span)
FROM {lagged_samples}
