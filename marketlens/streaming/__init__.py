"""Streaming jobs that incrementally update tables from input feeds.

Rows may arrive arbitrarily late or be corrected at any time, so the jobs set no watermark. State is
stored in Parquet tables rather than on executors, and each batch reads only the keys it affects.
"""
