"""Money arithmetic.

Prices are stored as doubles. Summing doubles gives last digits that depend
on the order rows arrive in, which changes with partitioning. Sums here do
not: every value is cut into three whole numbers, two of the bits before the
point and one of the digits behind it, and these add up exactly in any order.

Values are counted in 1/10,000 currency units. A price with up to four decimals
is a whole number of them; other prices keep twelve decimals, and totals ten.
Totals may have any size; a sum over a price that is not a number, or beyond
10^20, is NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places that prices usually have at most.
PRICE_SCALE = 4
_UNITS = 10 ** PRICE_SCALE
#: Bits of the middle part, before the point, and what the part behind it is counted in.
_MIDDLE_BITS = 30
_FRACTIONS = 10 ** 8
#: Larger values are not summed.
_LARGEST = float(1 << 80)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(price: Column | str) -> Column:
    """A unit price in 1/10,000 currency units: a whole number if it has up to four decimals."""
    value = _col(price).cast("double")
    scaled = value * F.lit(float(_UNITS))
    whole = F.rint(scaled)
    return F.when(whole / F.lit(float(_UNITS)) == value, whole).otherwise(scaled)


def line_revenue(qty: Column | str = "qty", price: Column | str = "price") -> Column:
    """Units times unit price, in 1/10,000 currency units."""
    return _col(qty).cast("double") * money(price)


def money_sum(value: Column | str) -> Column:
    """Aggregate: the sum of money values, as a decimal, whatever their order."""
    value = _col(value)
    fits = F.abs(value) < F.lit(_LARGEST)
    high = F.floor(value / F.lit(float(1 << _MIDDLE_BITS)))
    rest = value - high.cast("double") * F.lit(float(1 << _MIDDLE_BITS))
    middle = F.floor(rest)
    low = F.rint((rest - middle.cast("double")) * F.lit(float(_FRACTIONS))).cast("bigint")
    total = lambda part: F.sum(F.when(fits, part)).cast("decimal(20,0)")
    found = (total(high) * F.lit(Decimal(1 << _MIDDLE_BITS)) + total(middle)
             + total(low) / F.lit(Decimal(_FRACTIONS)))
    return F.when(F.coalesce(F.every(fits), F.lit(False)), found)


def money_to_double(value: Column | str) -> Column:
    """A sum of money values in currency units, as the double the marts store.

    It is divided as a decimal, then rounded to a double once.
    """
    return (_col(value).try_cast("decimal(32,6)") / F.lit(_UNITS)).cast("double")
