"""Labelled bins of the share of days below the detection limit, and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the trend chart's detection-limit classes, in presentation order.
MDL_TYPE_LABELS = ("<50% below MDL", "50-75% below MDL", "75-90% below MDL", ">90% below MDL")

# Labels of the national statistics' average detection-limit category, in order.
MDL_CATEGORY_LABELS = (
    "<50% below MDL on avg",
    "Between 50 and 75% below MDL on avg",
    "Between 75 and 90% below MDL on avg",
    "More than 90% below MDL on avg",
)

# Labels of the row-level category drawn beside one site's pollutants, in order.
MDL_CATEGORY_SHORT_LABELS = (
    "<50% below MDL",
    "Between 50 and 75% below MDL",
    "Between 75 and 90% below MDL",
    "More than 90% below MDL",
)


def pct_bin(pct: Column | str, labels, capped: bool) -> Column:
    """Bin a percentage at 50 / 75 / 90 into four labels.

    With ``capped`` the top class ends at 100 inclusive and larger values get
    NULL; without it the top class is open-ended.  NULL input gives NULL.
    """
    p = F.col(pct) if isinstance(pct, str) else pct
    top = (p <= 100) if capped else (p >= 90)
    return (
        F.when(p < 50, F.lit(labels[0]))
        .when(p < 75, F.lit(labels[1]))
        .when(p < 90, F.lit(labels[2]))
        .when(top, F.lit(labels[3]))
    )


def pct_bin_ord(pct: Column | str, capped: bool) -> Column:
    """Ordinal 1-4 of :func:`pct_bin`, NULL where the label is NULL."""
    return pct_bin(pct, (1, 2, 3, 4), capped).cast("int")


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, an exact decimal half going to the even digit."""
    return F.bround(F.col(c) if isinstance(c, str) else c, digits)
