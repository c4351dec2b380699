SELECT * FROM {clean_metadata} JOIN {run_aggregates} USING (uid)
