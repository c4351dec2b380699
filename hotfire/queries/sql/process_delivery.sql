WITH run_metadata AS {read_metadata_csv},
runs AS (SELECT * EXCLUDE (line_no) FROM {filled_metadata} QUALIFY line_no = max(line_no) OVER (PARTITION BY uid))
SELECT runs.*, files.* EXCLUDE (folder, filename, file_id)
FROM runs JOIN {stream_file_aggregates} files ON folder = split AND files.filename = runs.filename
