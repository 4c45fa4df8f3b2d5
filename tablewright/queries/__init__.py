"""Predefined analyses of a lender's tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds the DuckDB SQL reference queries for its PySpark counterpart; the tests compare their results.
Analyses that write output use a new folder under the session's shared checkpoint folder.
"""
