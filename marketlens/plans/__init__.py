"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They run the operators, jobs, streams and models with the standard tables and settings. Queries
that write output use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB queries, which the tests use as reference results.
"""
