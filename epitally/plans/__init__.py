"""DataFrame transformations for the panels and reports. Publishing is left to ``epitally.jobs``.

Functions that take ``(spark, data_dir)`` read their inputs from a directory of tables. The
underlying transformations take DataFrames, so the same logic serves batch, incremental and
streaming runs. Each ``*_sql`` module reimplements the matching PySpark module in DuckDB SQL.
"""
