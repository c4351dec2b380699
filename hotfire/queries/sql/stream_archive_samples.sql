WITH readings AS (
    SELECT DISTINCT uid, pos, measured_at, ton,
        if(isfinite(thrust), thrust, NULL) AS thrust, if(isfinite(mfr), mfr, NULL) AS mfr,
        coalesce(vl, 0) AS vl, if(isfinite(anomaly_code), anomaly_code, 0) AS anomaly_code
    FROM live_samples
)
SELECT *, coalesce(thrust BETWEEN -0.1 AND 15 AND mfr BETWEEN -10 AND 3000, false) AS in_range FROM readings
