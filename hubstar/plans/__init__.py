"""The warehouse's tables and analytics as DataFrame plans.

Functions here take DataFrames (or paths for publishing jobs) and return lazy
DataFrames; nothing runs until the caller writes or collects. SQL constants
named ``*_SQL`` state the same results for DuckDB over the raw tables and are
used by the tests as independent references.
"""
