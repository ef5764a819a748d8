"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or ``expr``. The
jobs build hundreds of expressions per plan, one for each product or feature, and a string needs a single JVM call
whereas a tree of ``Column`` operators needs several per node.
"""
