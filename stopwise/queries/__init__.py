"""Predefined queries over an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
"""
