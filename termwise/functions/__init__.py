"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``.
This lets wide, generated projections use a single JVM call instead of one call per operator.
"""
