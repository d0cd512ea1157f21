"""Keep an expensive column from being evaluated twice.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting the expressions themselves; a filter on a decoded URL or
a parsed payload then runs the decoder in the scan and again for the output
column. A column produced by a generator cannot be substituted, so filters
on it stay above: ``select(..., evaluated_once(expr).alias(name))``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def evaluated_once(expr: Column) -> Column:
    """``expr`` as the output of a one-element ``explode``: one row in, one
    row out (a NULL value stays a row), evaluated once per row."""
    return F.explode(F.array(expr))
