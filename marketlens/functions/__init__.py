"""Spark SQL expression builders.

Each builder takes column names or expressions as strings and returns a SQL string for
``selectExpr`` or ``pyspark.sql.functions.expr``. The daily metrics contain a few thousand
operators, and passing them as SQL takes one JVM call per column instead of several per operator.
"""
