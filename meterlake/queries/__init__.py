"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``, each a file or a directory. Queries
that write layers or tables use their own temporary directory, so they are isolated from each other.
To persist a job's output, call it from ``meterlake.plans`` or ``meterlake.streaming``.
"""
