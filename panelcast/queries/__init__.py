"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. If a query can be expressed in
SQL, the matching ``*_sql`` module holds a DuckDB reference query, and the tests compare the two
results.
"""
