WITH anchored AS (
    SELECT *,
        last(if(thrust IS NULL, NULL, {'p': pos, 'v': thrust}) IGNORE NULLS) OVER upwards AS t0,
        last(if(thrust IS NULL, NULL, {'p': pos, 'v': thrust}) IGNORE NULLS) OVER downwards AS t1,
        last(if(mfr IS NULL, NULL, {'p': pos, 'v': mfr}) IGNORE NULLS) OVER upwards AS m0,
        last(if(mfr IS NULL, NULL, {'p': pos, 'v': mfr}) IGNORE NULLS) OVER downwards AS m1
    FROM {present_samples}
    WINDOW upwards AS (PARTITION BY uid ORDER BY pos), downwards AS (PARTITION BY uid ORDER BY pos DESC)
),
filled AS (
    SELECT uid, pos, vl, anomaly_code,
        coalesce(time_s, median(time_s) OVER (PARTITION BY uid), 0) AS time_s,
        coalesce(ton, median(ton) OVER (PARTITION BY uid), 0) AS ton,
        coalesce(thrust, t0.v + (t1.v - t0.v) * ((pos - t0.p) / (t1.p - t0.p)), t0.v, t1.v) AS thrust,
        coalesce(mfr, m0.v + (m1.v - m0.v) * ((pos - m0.p) / (m1.p - m0.p)), m0.v, m1.v) AS mfr
    FROM anchored
)
SELECT uid, pos, time_s, ton, thrust, mfr, vl, anomaly_code
FROM filled
QUALIFY row_number() OVER (PARTITION BY uid, time_s, ton, thrust, mfr, vl, anomaly_code ORDER BY pos) = 1
