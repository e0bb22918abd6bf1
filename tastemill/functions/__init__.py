"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL strings, so the expressions compose, work in ``selectExpr``, ``where`` and
``spark.sql``, and run inside the JVM. ``arrays`` is the exception: it converts vectors between Arrow and numpy.
"""
