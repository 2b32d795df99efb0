"""Spark jobs, organized into one package per subject area.

In each package, ``queries`` and ``explore`` contain entry points that take ``(spark, data_dir)``, and ``duckdb_sql``
contains the reference queries for the tests. The other modules contain source-independent DataFrame transformations.
"""
