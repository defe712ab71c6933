"""Row-level expression builders.

Functions in ``readings``, ``calendar`` and ``measures`` take and return Spark SQL expression strings, as in
``F.expr(money("price"))``. One definition therefore works for both DataFrames and SQL functions, and needs a
single Py4J call, whereas a ``Column`` expression tree needs several per node.
"""
