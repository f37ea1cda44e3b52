"""Row-level transformations as Spark SQL expression strings.

These functions take and return SQL fragments. A composed expression is parsed once, whereas the
equivalent tree of ``Column`` objects would require a JVM round trip for every operator.
"""
