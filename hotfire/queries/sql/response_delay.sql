WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY pos) AS place
    FROM run_samples JOIN (SELECT DISTINCT uid, sn FROM run_metadata) USING (uid)
), asked AS (
    SELECT uid, sn, signal, lag_rows, place - lag_rows AS place, if(signal = 'thrust', thrust, mfr) AS value
    FROM readings, range(51) lags(lag_rows), (VALUES ('thrust'), ('mfr')) signals(signal)
), pairs AS (
    SELECT asked.sn, signal, lag_rows, if(isfinite(value), ton, NULL) AS x,
        if(isfinite(value) AND ton IS NOT NULL, value, NULL) AS y
    FROM asked LEFT JOIN readings USING (uid, place)
), correlated AS (
    SELECT sn, signal, lag_rows::INT AS lag_rows, lag_rows / 100 AS delay_s, count(x) AS n,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs
    GROUP BY sn, signal, pairs.lag_rows
)
SELECT *, r IS NOT NULL AND row_number() OVER (PARTITION BY sn, signal ORDER BY r DESC NULLS LAST, lag_rows) = 1 AS peak
FROM correlated
