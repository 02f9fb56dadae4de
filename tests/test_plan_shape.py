"""Physical plans: one fact scan with pushed filters, keyed windows, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from countywise.plans import analytics, forecast, jurisdictions, reproduction
from countywise.plans.refresh import trends_of_loads
from countywise.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scan_prunes_columns(spark, mid_dir):
    t = Tables(spark, mid_dir)
    text = _formatted(jurisdictions.state_daily_totals(jurisdictions.all_county_daily_totals(t.daily_reports)))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    for f in ("EqualTo(country_region,US)", "IsNotNull(admin2)", "IsNotNull(province_state)"):
        assert f in pushed


@pytest.mark.parametrize(
    "run",
    [
        analytics.run_doubling_time_fit,
        analytics.run_top_counties_by_trailing_rate,
        forecast.run_next_week_case_forecast,
        reproduction.run_reproduction_number,
    ],
)
def test_reports_on_confirmed_cases_shuffle_no_other_measure(spark, mid_dir, run):
    shuffles = re.findall(r"Exchange hashpartitioning.*", _plan(run(spark, mid_dir)))
    assert shuffles and not any("deaths" in s or "recovered" in s for s in shuffles)


def test_refreshed_totals_are_shuffled_once(spark, small_dir):
    t = Tables(spark, small_dir)
    days = jurisdictions.DAY_KEYS
    loads = spark.createDataFrame([], ", ".join([*[f"{k} string" for k in days[:2]], "report_date date", "confirmed long, deaths long, recovered long"]))
    plan = _plan(trends_of_loads(loads, 0, t.county_population, t.county_crosswalk))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\), REPARTITION", plan)
    assert len(keyed) == 1 and "report_date" not in "".join(re.findall(r"Exchange hashpartitioning.*", plan))


# runners that write tables while they are called, rather than only building a plan
WRITING_RUNNERS = {
    "load_daily_reports_partitioned",
    "resume_report_load",
    "upsert_report_revisions",
}


def test_no_cross_joins_or_python_in_any_batch_job(spark, mid_dir):
    from countywise.__main__ import runners

    for name, run in sorted(runners().items()):
        if name in WRITING_RUNNERS:
            continue
        plan = _plan(run(spark, mid_dir))
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython"):
            assert bad not in plan, f"{name}: {bad}"
