"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that run a
full job write its outputs to a scratch directory on shared storage. To retain the outputs, call
the job in `flowtally.jobs` or `flowtally.streaming` with your own output directory.

Where a result can be expressed in SQL, the `<QUERY>_SQL` constant provides an independent DuckDB
reference implementation that the tests compare the query against.
"""
