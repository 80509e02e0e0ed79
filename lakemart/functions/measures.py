"""Business measures as column expressions.

Money is summed as an exact decimal and returned as double, so totals do not
depend on row order or partitioning; a double sum would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact type for money while it is multiplied and summed (cents).
MONEY = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money value as an exact two-place decimal (doubles round to the cent)."""
    return _col(c).cast(MONEY)


def month_bucket(d: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price as an exact decimal, with no discount or tax."""
    return money(price) * _col(quantity)
