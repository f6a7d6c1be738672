"""Whole jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the workload tables as ``<name>.parquet``.
"""
