"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of tables, a warehouse, a SQLite file, or a list of these. Queries never
modify their inputs: those that write use a copy in the session's scratch space.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""
