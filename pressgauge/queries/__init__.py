"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the Parquet tables listed in :mod:`pressgauge.sources.schema`. Queries that write
tables use a new subdirectory of ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
