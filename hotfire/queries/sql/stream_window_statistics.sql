WITH late AS (FROM live_samples WHERE epoch_us(sent_at) - epoch_us(measured_at) > 10000000)
SELECT uid, to_timestamp(floor(epoch_us(measured_at) / 1e6)) AS window_start, count(*) AS n_rows,
    count(*) FILTER (anomaly_code > 0) AS n_anomalous, count(*) FILTER (ton = 1) / count(*) AS duty_cycle,
    avg(thrust) AS thrust_mean, stddev_pop(thrust) AS thrust_std, avg(mfr) AS mfr_mean
FROM {stream_archive_samples} ANTI JOIN late USING (uid, pos)
GROUP BY ALL
