"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Where SQL
can state a job's result, the module keeps that SQL beside the job as a
constant named after it; it runs in DuckDB over the same tables, registered
as views under their names, and serves as the job's reference in tests.
"""
