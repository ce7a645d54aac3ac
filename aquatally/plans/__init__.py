"""Job entry points and their DataFrame transformations.

A job is a function of ``(spark, data_dir)`` that loads its tables and returns its result. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each package's ``sql`` module holds the DuckDB reference queries used to test its jobs.
"""
