"""Batch jobs.

Each job is a function taking ``(spark, input_dir, output_dir)``. It reads the tables in ``input_dir``, writes
named outputs under ``output_dir``, and returns its main result. If ``output_dir`` is omitted, it writes to
a scratch directory under ``spark.checkpoint.dir``.
"""
