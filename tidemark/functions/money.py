"""Money arithmetic.

Two roundings are in use:

* converted order amounts are rounded to 4 decimals *half to even* by scaling,
  rounding to the nearest integer and unscaling (the NumPy method);
* reported totals are exact decimal sums rounded *half away from zero*.

Sums run on ``decimal(38, 4)`` so the total does not depend on the order in
which partitions are combined; doubles would give different cents depending
on the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 4) -> Column:
    """Scale, round half to even, unscale (NumPy's ``round``)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_sum(c, decimals: int = 4) -> Column:
    """Order-independent sum of a money column with up to ``decimals`` decimals."""
    return F.sum(_col(c).cast(f"decimal(38,{decimals})"))


def quotient_half_up(total, count, digits: int) -> Column:
    """``total / count`` rounded half away from zero at ``digits`` (at most 4).

    ``total`` has at most 4 decimals and neither is negative.  The division is
    done on whole numbers, so the quotient is rounded once.  A ``count`` of 0
    gives NULL.
    """
    scaled = (_col(total).cast(SUM_TYPE) * 10_000).cast("decimal(37,0)")
    unit = (_col(count) * 10 ** (4 - digits)).cast("decimal(20,0)")
    rounded = F.call_function("div", scaled * 2 + unit, F.nullif(unit, F.lit(0).cast("decimal(20,0)")) * 2)
    return rounded / F.lit(float(10 ** digits))


def round_half_up(c, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")
