"""Scalar helper functions.

Except for ``distributions``, these functions take and return Spark SQL expression strings for
use in ``selectExpr``, ``where`` and ``expr``. Projections span dozens of features, and a SQL
string needs a single JVM call, whereas ``Column`` objects need several per operator.
"""
