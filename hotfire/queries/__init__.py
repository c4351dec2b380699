"""Query functions that compute each of the library's results from a Spark session and a data folder.

Each query reads the tables it needs from ``data_dir`` and returns a DataFrame. Queries that write output
take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
