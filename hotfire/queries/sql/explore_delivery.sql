WITH dataset AS {process_delivery} SELECT * FROM {report_of_dataset}
