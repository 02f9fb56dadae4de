"""Column expressions: names, dates, rates and run stamps."""

from countywise.functions.dates import (
    date_from_parts,
    format_day,
    stamp_from_name,
    to_int,
)
from countywise.functions.names import canonical_name, entity_label, fold_unicode, name_key
from countywise.functions.rates import difference_or_zero, per_capita, round_rate

__all__ = [
    "canonical_name",
    "date_from_parts",
    "difference_or_zero",
    "entity_label",
    "fold_unicode",
    "format_day",
    "name_key",
    "per_capita",
    "round_rate",
    "stamp_from_name",
    "to_int",
]
