SELECT DISTINCT * FROM {filled_metadata}
