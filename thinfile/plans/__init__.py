"""Batch jobs and reports, grouped by domain.

Each module contains DataFrame transformations and query entry points. A query takes a SparkSession
and a data directory, runs one job on that directory's tables and returns the result. Any output it
writes goes to a new location in the cluster's shared directory.
"""
