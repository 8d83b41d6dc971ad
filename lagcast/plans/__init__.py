"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Queries that publish tables also accept an ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, the adjacent ``_sql`` module provides a
DuckDB reference implementation that favours the direct definition over scalability. The tests compare the two.
"""
