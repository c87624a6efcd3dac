"""Predefined jobs over a directory of input tables, each a function of `(spark, data_dir)`.

Jobs that persist data write to a new directory under `spark.checkpoint.dir` and return the data
read back from it. Each `*_sql` module reimplements the corresponding job module in DuckDB SQL, as
an independent reference that the tests compare against.
"""
