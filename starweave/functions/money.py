"""Exact money arithmetic.

Line values are computed in decimal so that sums are exact and agree across
engines: the discount, stored as a 32-bit float fraction, is first rounded to
four places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DISCOUNT_TYPE = "decimal(5,4)"
LINE_TOTAL_TYPE = "decimal(32,8)"
SUM_TYPE = "decimal(38,8)"


def discount4(c: Column | str) -> Column:
    """A float discount rounded to four places, as decimal(5,4)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("double"), 4).cast(DISCOUNT_TYPE)


def line_total(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """Quantity * UnitPrice * (1 - Discount) as decimal(32,8); NULL when any term is NULL."""
    q = (F.col(quantity) if isinstance(quantity, str) else quantity).cast("decimal(5,0)")
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    one_minus = F.lit(Decimal("1")) - discount4(discount)
    return (q * p * one_minus).cast(LINE_TOTAL_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Sum of decimal values as decimal(38,8)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(SUM_TYPE)
