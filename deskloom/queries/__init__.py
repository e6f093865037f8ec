"""Predefined queries over a folder of the declared tables, each a function of `(spark, data_dir)`.

Queries use default settings and the stub models. A query that runs a job writes its output to a new
folder under `spark.checkpoint.dir`. Where a query can be expressed in SQL, an accompanying `_SQL`
constant holds the DuckDB equivalent, which the tests use as the reference.
"""
