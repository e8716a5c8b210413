"""Spark SQL expression builders. They take and return SQL strings for ``selectExpr``, ``where`` and ``F.expr``."""
