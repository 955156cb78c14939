"""Spark SQL expression builders.

These functions take and return SQL strings for use with `selectExpr`, `where` and `F.expr`.
Profiling and validation need hundreds of expressions per plan. Spark parses the strings in a single
JVM call, whereas `Column` objects would need several calls each.
"""
