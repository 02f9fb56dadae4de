"""Corrections to past reports: winning revisions, their upsert, and their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.names import with_folded_names
from countywise.plans.jurisdictions import all_county_daily_totals
from countywise.settings import fresh_dir
from countywise.sources.sinks import is_committed
from countywise.sources.tables import Tables
from countywise.streaming.changelog import COMPACT_EVERY, read_latest, write_batch

DAY_KEYS = ["admin2", "province_state", "report_date"]
MEASURES = ["confirmed", "deaths", "recovered"]


def applicable_revisions(revisions: DataFrame) -> DataFrame:
    """US revisions naming a jurisdiction, keyed by folded names like the totals."""
    r = revisions.where(
        (F.col("country_region") == "US") & F.col("admin2").isNotNull() & F.col("province_state").isNotNull()
    )
    r = with_folded_names(r, ["admin2", "province_state"])
    return r.select(
        F.col("norm_admin2").alias("admin2"),
        F.col("norm_province_state").alias("province_state"),
        "report_date",
        "revision_id",
        "revised_at",
        *MEASURES,
    )


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Per jurisdiction and day: the latest revision (larger id on ties) and the count.

    A max over a (revised_at, revision_id) struct: partial aggregation keeps one candidate
    per key in each task, so a heavily revised day never gathers in one place.
    """
    best = F.max(F.struct("revised_at", "revision_id", *MEASURES))
    return revisions.groupBy(*DAY_KEYS).agg(best.alias("_w"), F.count(F.lit(1)).alias("revisions"))


def upsert_revisions(base: DataFrame, winners: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Merge winning revisions into daily totals: non-NULL measures replace, new days insert.

    Columns of ``base`` named in ``carry`` come along; they are NULL for inserted days.
    """
    b = base.select(*DAY_KEYS, *[F.col(m).alias(f"_b_{m}") for m in MEASURES], *(carry or []))
    j = b.join(winners, DAY_KEYS, "full")
    revised = F.col("_w").isNotNull()
    return j.select(
        *DAY_KEYS,
        *[F.coalesce(F.col(f"_w.{m}"), F.col(f"_b_{m}")).alias(m) for m in MEASURES],
        revised.alias("revised"),
        F.col("_w.revision_id").alias("revision_id"),
        F.col("_b_confirmed").alias("_original_confirmed"),
        F.col("revisions"),
        *(carry or []),
    )


def start_corrected_totals(table_dir: str, base: DataFrame) -> None:
    """Create the corrected totals table from daily totals, unless it exists.

    A row keeps its reported measures beside the corrected ones, because a later correction
    without a value for a measure brings back the reported one.
    """
    if not is_committed(base.sparkSession, f"{table_dir}/batch_id=0"):
        reported = [F.col(m).alias(f"reported_{m}") for m in MEASURES]
        unrevised = [F.lit(None).cast("timestamp_ntz").alias("revised_at"), F.lit(None).cast("long").alias("revision_id")]
        write_batch(table_dir)(base.select(*DAY_KEYS, *MEASURES, *reported, *unrevised), 0)


def merge_revisions(
    table_dir: str, revisions: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Merge revisions into the corrected totals table as its batch ``batch_id`` (from 1).

    Only days whose winning revision changes are written, and nothing stored is rewritten.
    Merging a batch again, or its revisions under a later number, gives the same table.
    """
    winners = winning_revisions(applicable_revisions(revisions))
    current = read_latest(revisions.sparkSession, table_dir, DAY_KEYS, upto=batch_id - 1, only=winners)
    merged = winners.join(current.drop("batch_id"), DAY_KEYS, "left")
    newer = F.struct("_w.revised_at", "_w.revision_id") > F.struct("revised_at", "revision_id")
    changed = merged.where(F.col("revision_id").isNull() | newer).select(
        *DAY_KEYS,
        *[F.coalesce(f"_w.{m}", f"reported_{m}").alias(m) for m in MEASURES],
        *[f"reported_{m}" for m in MEASURES],
        F.col("_w.revised_at").cast("timestamp_ntz").alias("revised_at"),
        "_w.revision_id",
    )
    write_batch(table_dir, DAY_KEYS, compact_every)(changed, batch_id)


def read_corrected_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corrected totals table: one row per jurisdiction and day."""
    revised = F.col("revision_id").isNotNull().alias("revised")
    return read_latest(spark, table_dir, DAY_KEYS).select(*DAY_KEYS, *MEASURES, revised, "revision_id")


def revision_impact(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Original against corrected confirmed totals for every revised jurisdiction day."""
    merged = upsert_revisions(all_county_daily_totals(reports), winning_revisions(applicable_revisions(revisions)))
    r = merged.where(F.col("revised"))
    return r.select(
        *DAY_KEYS,
        F.col("_original_confirmed").alias("original_confirmed"),
        F.col("confirmed").alias("corrected_confirmed"),
        (F.col("confirmed") - F.col("_original_confirmed")).alias("delta"),
        "revisions",
    )


def duplicate_revision_deliveries(revisions: DataFrame) -> DataFrame:
    """Corrections delivered more than once under different revision ids.

    The id list is the result itself, so ids are gathered per group of copies; groups of one go.
    """
    payload = [c for c in revisions.columns if c != "revision_id"]
    groups = revisions.groupBy(*payload).agg(
        F.min("revision_id").alias("keep_id"),
        F.array_sort(F.collect_list("revision_id")).alias("_ids"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") >= 2)
    return groups.select("keep_id", F.slice("_ids", 2, F.size("_ids")).alias("dropped_ids"), "copies")


def revision_latency_by_state(revisions: DataFrame, late_days: int = 7) -> DataFrame:
    """How long after a report day its corrections arrive, per state and report month.

    One row per folded US state name and month of the revised day: distinct deliveries
    (copies delivered under a new id count once), the mean and largest delay in whole days
    from the report day to revised_at, and how many arrived more than ``late_days`` later.
    The delay says how long a published snapshot for that month stays provisional.
    """
    payload = [c for c in revisions.columns if c != "revision_id"]
    r = revisions.where((F.col("country_region") == "US") & F.col("province_state").isNotNull())
    r = r.dropDuplicates(payload)
    delay = F.datediff(F.to_date("revised_at"), F.col("report_date"))
    keyed = with_folded_names(r, ["province_state"]).select(
        F.col("norm_province_state").alias("province_state"),
        F.trunc("report_date", "month").alias("report_month"),
        delay.alias("_delay"),
    )
    return keyed.groupBy("province_state", "report_month").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.avg("_delay").alias("mean_delay_days"),
        F.max("_delay").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("_delay") > late_days, True)).alias("late_revisions"),
    )


def run_revision_latency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_latency_by_state(Tables(spark, data_dir).report_revisions)


def run_upsert_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected totals table in a fresh folder, merge all revisions, read it back."""
    t = Tables(spark, data_dir)
    table_dir = fresh_dir(spark, "corrected_totals")
    start_corrected_totals(table_dir, all_county_daily_totals(t.daily_reports))
    merge_revisions(table_dir, t.report_revisions, batch_id=1)
    return read_corrected_totals(spark, table_dir)


def run_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return revision_impact(t.daily_reports, t.report_revisions)


def run_duplicate_revision_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_revision_deliveries(Tables(spark, data_dir).report_revisions)
