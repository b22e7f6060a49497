"""Row-level business rules as Spark SQL expressions.

Each function takes column names or expressions and returns a SQL string, so the same definition works with
``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``, in both batch and streaming jobs.
"""
