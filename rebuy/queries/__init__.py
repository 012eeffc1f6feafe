"""Predefined queries: each takes a SparkSession and the input data directory and returns a DataFrame.

The ``*_sql`` modules provide DuckDB SQL reference implementations; the tests compare the results.
"""
