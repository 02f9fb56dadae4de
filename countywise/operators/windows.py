"""Keyed window steps: previous values, changes and trailing means.

Every window is partitioned by the entity keys and ordered by date, so each entity's
series is one partition of a few hundred rows, never one global partition. All lags
share one window specification and all means another with the same keys, so Spark sorts
once after a single shuffle on the keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countywise.functions.rates import difference_or_zero, per_capita


@dataclass(frozen=True)
class TrendNames:
    """Column-name templates for the columns generated per measure ``m``."""

    rate: str = "{m}_per_m"
    prev: str = "prev_{m}"
    change: str = "change_{m}"
    rate_prev: str = "prev_{m}_per_m"
    rate_change: str = "change_{m}_per_m"
    mean: str = "mean_{m}_per_m"

    def of(self, kind: str, m: str) -> str:
        return getattr(self, kind).format(m=m)


COUNTY_NAMES = TrendNames()
MEASURE_NAMES = TrendNames(
    rate="{m}_rate",
    prev="{m}_prev",
    change="{m}_change",
    rate_prev="{m}_rate_prev",
    rate_change="{m}_rate_change",
    mean="{m}_rate_mean",
)


def series_window(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def previous_values(df: DataFrame, keys: list[str], order: str, cols: dict[str, str]) -> DataFrame:
    """Add, for each ``source -> target`` pair, the previous row's value (NULL first)."""
    w = series_window(keys, order)
    return df.withColumns({target: F.lag(source).over(w) for source, target in cols.items()})


def period_changes(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``target = current - previous`` (0 when either is NULL) for each pair."""
    return df.withColumns({t: difference_or_zero(cur, prev) for t, (cur, prev) in pairs.items()})


def trailing_mean(
    df: DataFrame, keys: list[str], order: str, cols: dict[str, str], preceding: int = 7
) -> DataFrame:
    """Mean over the current row and up to ``preceding`` earlier rows (rows, not days).

    The default 7 spans eight rows. Decimal inputs keep Spark's exact average, rounded
    half up to four more decimal places.
    """
    w = series_window(keys, order).rowsBetween(-preceding, 0)
    return df.withColumns({target: F.avg(source).over(w) for source, target in cols.items()})


def add_trends(
    df: DataFrame,
    keys: list[str],
    order: str,
    measures: list[str],
    population: str,
    names: TrendNames = COUNTY_NAMES,
    scale: int = 1_000_000,
    preceding: int = 7,
) -> DataFrame:
    """Rates, previous values, changes and trailing means of rate changes per measure.

    ``df`` must hold one row per (keys, order); rates are rounded before differencing,
    and a NULL total zeroes its own change and the next one.
    """
    df = df.withColumns({names.of("rate", m): per_capita(m, population, scale) for m in measures})
    lags: dict[str, str] = {}
    for m in measures:
        lags[m] = names.of("prev", m)
        lags[names.of("rate", m)] = names.of("rate_prev", m)
    df = previous_values(df, keys, order, lags)
    pairs: dict[str, tuple[str, str]] = {}
    for m in measures:
        pairs[names.of("change", m)] = (m, names.of("prev", m))
        pairs[names.of("rate_change", m)] = (names.of("rate", m), names.of("rate_prev", m))
    df = period_changes(df, pairs)
    means = {names.of("rate_change", m): names.of("mean", m) for m in measures}
    return trailing_mean(df, keys, order, means, preceding)
