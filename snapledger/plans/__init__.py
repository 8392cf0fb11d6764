"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

A job reads its input tables from ``data_dir`` and writes to its own new directory. Each module
has a ``<module>_sql`` counterpart with independent DuckDB reference queries for the same results.
"""
