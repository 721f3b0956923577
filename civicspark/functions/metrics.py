"""Derived metrics: changes, rates, shares and logs, with one rounding rule.

Rounding is half to even at the given number of places, ``rint(x * 10^d) / 10^d``, which agrees
with NumPy and with DuckDB's ``round_even``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    scale = float(10**places)
    return F.rint(x * scale) / scale


def percent_change(current: Column, previous: Column, places: int = 2) -> Column:
    """``(current - previous) / previous * 100``; NULL if either is NULL or ``previous`` is 0."""
    return round_half_even(F.try_divide(current - previous, previous) * 100.0, places)


def point_change(current: Column, previous: Column, places: int = 2) -> Column:
    """``current - previous``; NULL if either is NULL."""
    return round_half_even(current.cast("double") - previous.cast("double"), places)


def rate_per_100k(count: Column, population: Column, places: int = 2) -> Column:
    """``count / population * 100000``; NULL unless the population is positive."""
    return F.when(population > 0, round_half_even(count / population * 100000.0, places))


def share_percent(part: Column, total: Column, places: int = 2) -> Column:
    """``part / total * 100``; 0 when the total is 0."""
    return F.when(total > 0, round_half_even(part / total * 100.0, places)).otherwise(F.lit(0.0))


def log_feature(x: Column, places: int = 4) -> Column:
    """Natural log; NULL unless the value is positive."""
    return F.when(x > 0, round_half_even(F.ln(x), places))



def mean_half_even(x: Column, places: int = 2) -> Column:
    """Aggregate: the unweighted mean of ``x`` rounded half to even at ``places``.

    The mean is taken in decimal arithmetic and rounded with ``bround``, so a mean that is exactly
    halfway (such as 948.745) rounds the same whatever the order in which rows are summed. Values
    too large for the decimal type fall back to the double mean.
    """
    dec = x.try_cast("decimal(38,8)")
    exact = F.bround(F.sum(dec) / F.count(dec), places).cast("double")
    return F.when(F.count(dec) == F.count(x), exact).otherwise(round_half_even(F.avg(x), places))
