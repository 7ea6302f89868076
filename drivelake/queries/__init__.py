"""Predefined queries: each takes ``(spark, data_dir)``, reads a dataset's tables and returns a DataFrame.

Queries that write use a scratch store in the session's shared directory, so the input dataset is never
modified. Each module has a ``<module>_sql`` counterpart with straightforward reference implementations
in DuckDB SQL; the tests compare the results of the two.
"""
