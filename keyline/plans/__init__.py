"""Jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet file per
table (``count_log.parquet``, ``line_log.parquet``, ...), composes the
operators of :mod:`keyline.operators` and returns a lazy DataFrame.
"""
