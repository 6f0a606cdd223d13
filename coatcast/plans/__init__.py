"""Batch jobs and reports. Each takes a session and a source folder and returns a DataFrame.

Those that write also take an ``output`` folder. The ``*_sql`` modules state the same results in
DuckDB's SQL, as an independent definition for the tests.
"""
