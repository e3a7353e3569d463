"""Runnable jobs: each takes a Spark session and the folder holding the
loader's tables (``watchlist``, ``api_payloads``, ``bar_landing``,
``bar_history`` as Parquet) and returns its result as a DataFrame.

Jobs that write put their output under a fresh folder below the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
