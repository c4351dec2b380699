-- The readings of the readable files in the layout of run_samples, with the file's version as uid.
SELECT file_id AS uid, pos, time_s, ton, thrust, mfr, vl, anomaly_code
FROM {read_recording_files} JOIN {audit_recording_files} USING (folder, filename)
