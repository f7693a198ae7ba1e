"""Spark jobs, grouped by domain. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables or models also take ``out_dir``, the directory of their
:class:`~tabulark.sources.workspace.Workspace`. Each domain's ``sql`` module provides DuckDB
reference queries for the exact results, which the tests compare with the job output.
"""
