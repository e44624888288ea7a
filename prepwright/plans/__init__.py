"""Job definitions, with one package per domain.

In each package, ``queries`` provides ``(spark, data_dir)`` functions that run the jobs on a folder
of Parquet tables, and ``sql`` computes the same results independently in DuckDB SQL.
"""
