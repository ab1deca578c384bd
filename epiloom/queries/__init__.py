"""Named queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to
a new directory under the shared checkpoint directory. Where a query can be expressed in SQL, the
matching ``*_sql`` module provides a DuckDB reference query for the tests.
"""
