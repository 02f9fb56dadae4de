"""Per-capita rates and guarded differences."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_LIMIT = 10**10  # decimal(10,0) holds rates below this bound


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def per_capita(value: Column | str, population: Column | str, scale: int = 1_000_000) -> Column:
    """``value * scale / population`` rounded half away from zero to a whole number.

    Decimal arithmetic: with bigint inputs the quotient keeps at least 11 decimal places
    before ``round`` (half up, i.e. away from zero), and a true quotient that is not a
    half lies at least 1/(2*population) from one, so ties such as 50.5 round to 51 and
    -2.5 to -3 exactly for any population below 10^11. NULL when either input is NULL,
    the population is not positive, or the rate reaches 10^10 in magnitude (it would not
    fit decimal(10,0)).
    """
    v = _c(value).cast("decimal(19,0)")
    p = _c(population).cast("decimal(19,0)")
    rate = F.round(v * F.lit(Decimal(scale)) / p, 0)
    return F.when((p > 0) & (F.abs(rate) < F.lit(Decimal(RATE_LIMIT))), rate.cast("decimal(10,0)"))


def round_rate(col: Column | str) -> Column:
    """A rate rounded half away from zero to a whole number, NULL when it does not fit
    decimal(10,0)."""
    return _c(col).try_cast("decimal(10,0)")


def difference_or_zero(current: Column | str, previous: Column | str) -> Column:
    """``current - previous``, or 0 when either side is NULL."""
    return F.coalesce(_c(current) - _c(previous), F.lit(0))
