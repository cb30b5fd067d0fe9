"""Batch jobs and reports.

Each is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also
accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
