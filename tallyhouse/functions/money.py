"""Money columns.

The source stores money as double. The warehouse stores it as decimal(8,2),
rounded half away from zero, so sums are exact and 0.125 becomes 0.13.
Under ANSI mode a value that does not fit raises an error instead of
turning NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import COMMISSION, MONEY, MONEY_SUM


def to_money(col: Column | str) -> Column:
    """A double amount as decimal(8,2), rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def round_money(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale)


def money_sum(col: Column | str) -> Column:
    """Sum of decimal(8,2) amounts as decimal(18,2); NULL when every input is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def commission(rate: Column | str, amount: Column | str) -> Column:
    """rate * amount, exact on decimals, rounded once to cents as decimal(26,2)."""
    r = F.col(rate) if isinstance(rate, str) else rate
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(r * a, 2).cast(COMMISSION)
