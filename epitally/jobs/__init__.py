"""Batch jobs that write output to storage.

Every job takes ``(spark, data_dir, out_dir=None)`` and returns its output. If ``out_dir`` is
omitted, it writes to a new directory under ``spark.checkpoint.dir`` and logs the path.
"""
