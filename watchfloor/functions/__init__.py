"""Scalar SQL expression builders.

Each function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` and ``agg``.
A string is sent to the JVM in one call, whereas a ``Column`` tree needs several calls per node,
which costs seconds per job for the wide projections used in log parsing. Python values are embedded
in expressions only through :func:`watchfloor.functions.sql.literal`.
"""
