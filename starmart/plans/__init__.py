"""Spark jobs, grouped by subject area.

A job is a function `(spark, source, ...)` that returns a DataFrame. `source` is a directory of
Parquet tables or a mapping from table name to DataFrame. Jobs that write tables take a
`warehouse`, and use a temporary one if none is given.
"""
