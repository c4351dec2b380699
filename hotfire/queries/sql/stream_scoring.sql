WITH run_samples AS (SELECT *, NULL::DOUBLE AS time_s FROM {stream_archive_samples})
SELECT model_name, uid, pos, measured_at, scored.thrust, prediction, residual
FROM {predictions_of_saved_models} scored JOIN run_samples USING (uid, pos)
WHERE history_span = 10
