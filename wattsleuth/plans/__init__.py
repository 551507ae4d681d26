"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Each query module has a matching `*_sql` module with reference implementations in DuckDB SQL. The
tests validate the query results against these references.
"""
