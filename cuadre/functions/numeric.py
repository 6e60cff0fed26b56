"""Money, ratio and growth expressions.

All rounding is half away from zero (Spark's ``round`` on decimals), and
amounts stay decimal end to end: ratios divide decimals, never doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY, QTY

GROWTH = "decimal(18,2)"
WHOLE = "decimal(18,0)"


def money(c: Column) -> Column:
    """Cast an amount (or a sum of amounts) to ``decimal(18,2)``."""
    return c.cast(MONEY)


def qty(c: Column) -> Column:
    return c.cast(QTY)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(num / den, scale)``; NULL when ``den`` is 0 or NULL."""
    return F.round(F.try_divide(num, den), scale)


def whole_ratio(num: Column, den: Column) -> Column:
    """Average rounded to a whole number, as ``decimal(18,0)``."""
    return ratio(num, den, 0).cast(WHOLE)


def _g(cur: Column, prior: Column) -> Column:
    return F.round(F.try_divide(cur - prior, prior) * 100, 2)


def growth(cur: Column, prior: Column, policy: str) -> Column:
    """Percent growth of ``cur`` over ``prior`` to 2 dp under a zero policy.

    ``prior = 0`` is tested first. A negative base is not special-cased.

    * ``base_100``   - prior 0 gives 100, cur 0 gives -100.
    * ``closed_0``   - prior 0 gives 100, cur 0 gives 0.
    * ``either_100`` - either side 0 gives 100.
    * ``unit_base``  - prior 0 gives ``cur * 100``, cur 0 gives -100 (totals).
    """
    if policy == "base_100":
        out = F.when(prior == 0, F.lit(100)).when(cur == 0, F.lit(-100)).otherwise(_g(cur, prior))
    elif policy == "closed_0":
        out = F.when(prior == 0, F.lit(100)).when(cur == 0, F.lit(0)).otherwise(_g(cur, prior))
    elif policy == "either_100":
        out = F.when((prior == 0) | (cur == 0), F.lit(100)).otherwise(_g(cur, prior))
    elif policy == "unit_base":
        out = (F.when(prior == 0, F.round(cur * 100, 2))
               .when(cur == 0, F.lit(-100)).otherwise(_g(cur, prior)))
    else:
        raise ValueError(f"unknown growth policy {policy!r}")
    return out.cast(GROWTH)


GROWTH_POLICIES = ("base_100", "closed_0", "either_100", "unit_base")
