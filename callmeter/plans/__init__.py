"""Predefined queries: functions that take `(spark, data_dir)` and read a directory of input tables.

Each query passes tables to operators or jobs and provides default parameters. Queries that write
tables put them under `output`, falling back to a new directory under `spark.checkpoint.dir`. Where
a query can be expressed in plain SQL, an adjacent `<NAME>_SQL` constant holds the DuckDB
equivalent, and the tests verify that both return the same result.
"""
