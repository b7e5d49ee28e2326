"""Scalar expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``, ``F.expr`` or
:func:`wattloom.functions.sql.assign`. The tables have dozens of columns, and an expression string needs only
one JVM call, whereas a tree of ``Column`` objects needs one per node.
"""
