"""Batch jobs. Each takes a SparkSession and the archive's data, and returns a DataFrame.

``data`` is a directory of ``<source name>.parquet`` tables, a ``Sources`` mapping or an open
``Archive``. Jobs that write data take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
