"""Named queries over the standard input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job creates a new directory for it on shared storage and returns the job's output. Most
queries have an adjacent ``.sql`` file of the same name with a DuckDB reference implementation used by the tests.
"""
