WITH dataset AS {run_dataset} SELECT * FROM {quality_of_dataset}
