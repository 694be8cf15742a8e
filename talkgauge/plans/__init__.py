"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query applies the library's operators and jobs to the tables in a data directory. Any data it
persists is written to a new directory under the cluster's shared directory.

Each query module has a companion ``_sql`` module with DuckDB reference implementations, written
for clarity rather than scale. The tests compare the results of the two.
"""
