"""Row filters: name rules scoped to a parent, report periods, valid dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.functions.dates import date_from_parts, to_int
from countywise.spec import NameRule


def name_rule_predicate(name: str, parent: str, rules: tuple[NameRule, ...]) -> Column:
    """OR over rules of: exact, case-sensitive parent AND a plain-substring needle match.

    Needles are matched with ``contains`` on the lower-cased name, so '_' and '%' in a
    needle have no wildcard meaning.
    """
    lowered = F.lower(F.col(name))
    per_rule = [
        (F.col(parent) == F.lit(rule.parent))
        & reduce(lambda a, b: a | b, [lowered.contains(F.lit(n)) for n in rule.needles])
        for rule in rules
    ]
    return reduce(lambda a, b: a | b, per_rule)


def filter_name_like(df: DataFrame, col: str, needles: list[str]) -> DataFrame:
    """Keep rows whose ``col`` contains any needle, ignoring case (plain substrings)."""
    lowered = F.lower(F.col(col))
    return df.where(reduce(lambda a, b: a | b, [lowered.contains(F.lit(n.lower())) for n in needles]))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``text``, case-sensitive."""
    return df.where(F.col(col).contains(F.lit(text)))


def filter_equals(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Keep rows equal to every ``column -> value`` pair; NULL matches nothing."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()]))


def filter_scoped_names(df: DataFrame, name: str, parent: str, rules: tuple[NameRule, ...]) -> DataFrame:
    """Keep rows whose ``name`` matches a rule of its exact ``parent``."""
    return df.where(name_rule_predicate(name, parent, rules))


def period_predicate(country: str, year: int, after_month: int) -> Column:
    """One country, one year and the months strictly after a bound, parts read as numbers."""
    return (
        (F.col("country_region") == F.lit(country))
        & (to_int("year") == F.lit(year))
        & (to_int("month") > F.lit(after_month))
    )


def scan_period(df: DataFrame, country: str = "US", year: int = 2020, after_month: int = 3) -> DataFrame:
    """Report rows of one country, year and the months after ``after_month``."""
    return df.where(period_predicate(country, year, after_month))


def with_report_date(df: DataFrame, name: str = "report_date") -> DataFrame:
    """Add the calendar date of the stored parts and drop rows whose parts name no date."""
    return df.withColumn(name, date_from_parts("year", "month", "day")).where(F.col(name).isNotNull())


def us_jurisdiction_rows(reports: DataFrame, country: str = "US") -> DataFrame:
    """Rows of one country that name both a jurisdiction and its state."""
    return reports.where(
        (F.col("country_region") == F.lit(country))
        & F.col("admin2").isNotNull()
        & F.col("province_state").isNotNull()
    )


def exclude_members(df: DataFrame, col: str, names: list[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``names``; NULL names stay."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(names))
