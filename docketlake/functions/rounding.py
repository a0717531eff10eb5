"""Exact rounding of ratios of integer counts.

Percentages and means are ratios of two integer aggregates.  Rounding them
through a double can land on the wrong side of a tie, so the rounding here is
done in integer arithmetic on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _round_ratio(num: Column | str, den: Column | str, digits: int, half_even: bool) -> Column:
    num, den = _col(num), _col(den)
    scale = 10**digits
    n = num.cast("decimal(38,0)") * F.lit(scale)
    d = den.cast("decimal(38,0)")
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(n)
    r = F.pmod(a, d)
    q = ((a - r) / d).cast("decimal(38,0)")
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.lit(not half_even) | (F.pmod(q, F.lit(2)) == 1)))
    q = F.when(up, q + 1).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise((sign * q).cast("double") / F.lit(float(scale)))


def ratio_half_even(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den rounded to ``digits`` decimals, ties to even; NULL when den is 0."""
    return _round_ratio(num, den, digits, half_even=True)


def ratio_half_up(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den rounded to ``digits`` decimals, ties away from zero; NULL when den is 0."""
    return _round_ratio(num, den, digits, half_even=False)
