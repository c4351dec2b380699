WITH run_samples AS (
    FROM {delivered_samples} WHERE uid IN (SELECT file_id FROM {recording_lines} WHERE 'ton' IN header)
)
SELECT folder, filename, file_id, figures.* EXCLUDE (uid) REPLACE (coalesce(pulses_count, 0) AS pulses_count)
FROM {audit_recording_files} LEFT JOIN {run_aggregates} figures ON uid = file_id
WHERE status = 'ok'
