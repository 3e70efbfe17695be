"""Built-in analytical queries for a link dataset.

Every query is a function that takes a SparkSession and ``sf_dir``, the directory containing the
tables described in :mod:`linkrank.sources.tables`, and returns a DataFrame. Queries that can be
expressed in SQL have a DuckDB reference query next to the function, and the tests compare the two.
"""
