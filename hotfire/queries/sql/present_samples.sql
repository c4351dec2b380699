SELECT uid, pos,
    if(isfinite(time_s), time_s, NULL) AS time_s,
    ton::DOUBLE AS ton,
    if(isfinite(thrust), thrust, NULL) AS thrust,
    if(isfinite(mfr), mfr, NULL) AS mfr,
    coalesce(vl, 0) AS vl,
    if(isfinite(anomaly_code), anomaly_code, 0) AS anomaly_code
FROM run_samples
