"""DataFrame -> DataFrame steps: filters, joins, aggregates, keyed windows, ordering."""

from countywise.operators.aggregates import daily_totals, distinct_rows, grand_total, sum_by_key
from countywise.operators.filters import (
    exclude_members,
    filter_contains,
    filter_equals,
    filter_name_like,
    filter_scoped_names,
    scan_period,
    with_report_date,
)
from countywise.operators.joins import (
    attach_denominator,
    crosswalk_names,
    override_values,
    require_mapped,
    restrict_to_entities,
)
from countywise.operators.ordering import first_rows, sort_by_name, sort_daily, union_series
from countywise.operators.projections import derive_columns
from countywise.operators.windows import add_trends, period_changes, previous_values, trailing_mean

# The crosswalk step under the name used where it labels a dimension for the fact table.
apply_crosswalk = crosswalk_names

__all__ = [
    "add_trends",
    "apply_crosswalk",
    "attach_denominator",
    "crosswalk_names",
    "daily_totals",
    "derive_columns",
    "distinct_rows",
    "exclude_members",
    "filter_contains",
    "filter_equals",
    "filter_name_like",
    "filter_scoped_names",
    "first_rows",
    "grand_total",
    "override_values",
    "period_changes",
    "previous_values",
    "require_mapped",
    "restrict_to_entities",
    "scan_period",
    "sort_by_name",
    "sort_daily",
    "sum_by_key",
    "trailing_mean",
    "union_series",
    "with_report_date",
]
