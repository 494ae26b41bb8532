"""Runnable jobs: each function reads named tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder, **parameters)``; ``folder`` holds one
Parquet table per name (``<folder>/<name>.parquet``).  Whole jobs that write
(stored tables, exported documents, per-report tables) write below the
shared folder named by ``spark.checkpoint.dir`` unless given a path.
"""
