"""Whole jobs and per-query entry points.

Every query function takes ``(spark, folder)``, where ``folder`` holds the
shop's tables as ``<name>.parquet``, and returns a DataFrame. Where a query's
result can be stated in SQL over the same tables, the statement sits beside
the function as a ``<NAME>_SQL`` constant.
"""
