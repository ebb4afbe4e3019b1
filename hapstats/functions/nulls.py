"""Missing-value rules of the pipeline, as plain Column expressions.

Spark's built-in aggregates skip NULL; the pipeline's means, sums and maxima are
*strict*: one missing input makes the result missing.  Conditional flags are
three-valued: a NULL condition gives NULL, never the "else" branch.  Every helper
here stays a built-in expression, so whole-stage codegen and partial
(map-side) aggregation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_present(c: Column) -> Column:
    return F.count(F.lit(1)) == F.count(c)


def strict_avg(c: Column | str) -> Column:
    """Mean that is NULL as soon as one input is NULL."""
    c = _col(c)
    return F.when(_all_present(c), F.avg(c))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL."""
    c = _col(c)
    return F.when(_all_present(c), F.sum(c))


def strict_max(c: Column | str) -> Column:
    """Maximum that is NULL as soon as one input is NULL."""
    c = _col(c)
    return F.when(_all_present(c), F.max(c))


def flag(cond: Column) -> Column:
    """1 when cond holds, 0 when it does not, NULL when cond is NULL (int)."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))
