SELECT folder, filename, pos,
    coalesce(number[1], (micros - first(micros) OVER (PARTITION BY file_id ORDER BY pos)) / 1e6) AS time_s,
    try_cast(trunc(number[2]) AS INT) AS ton, number[3] AS thrust, number[4] AS mfr,
    coalesce(try_cast(trunc(number[5]) AS INT), 0) AS vl, coalesce(number[6], 0) AS anomaly_code
FROM {recording_lines} SEMI JOIN (FROM {audit_recording_files} WHERE status = 'ok') USING (file_id)
WHERE pos IS NOT NULL
