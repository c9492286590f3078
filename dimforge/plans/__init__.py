"""Named jobs over the warehouse tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw tables
``<data_dir>/<table>.parquet``, composes the generic operators and, where the job
loads a table, writes it under the session's shared folder and returns what was
written, read back. Beside each job's code sits an independent SQL statement of its
result (DuckDB dialect, raw tables as views) used by the tests.
"""
