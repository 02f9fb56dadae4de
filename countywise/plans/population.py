"""Population denominators: totals by name, merged members, entity denominators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.names import canonical_name
from countywise.operators.aggregates import grand_total
from countywise.operators.filters import filter_scoped_names
from countywise.operators.joins import crosswalk_names, override_values, require_mapped
from countywise.sources.tables import Tables
from countywise.spec import CAPITAL_AREA_RULES, NameRule


def population_totals_by_name(population: DataFrame) -> DataFrame:
    """Sum of popestimate2019 and line count per exact (ctyname, stname), repeats included."""
    return population.groupBy("ctyname", "stname").agg(
        F.sum("popestimate2019").alias("population"), F.count(F.lit(1)).alias("lines")
    )


def population_grand_total(population: DataFrame) -> DataFrame:
    """One row: totals of the three estimate columns over every line, and the line count."""
    return grand_total(population, ["census2010pop", "popestimate2018", "popestimate2019"], "lines")


def entity_rule_preview(
    population: DataFrame, crosswalk: DataFrame, rules: tuple[NameRule, ...] = CAPITAL_AREA_RULES
) -> DataFrame:
    """The population lines each rule selects and their report names, to review a rule change.

    One row per needle, parent and line; a needle that selects nothing has one row with
    status 'no_lines'. 'unmapped' and 'ambiguous' lines would stop a publishing run.
    """
    pairs = sorted({(needle, rule.parent) for rule in rules for needle in rule.needles})
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("needle"), F.lit(p).alias("parent")) for n, p in pairs]))
    named = F.lower(F.trim("ctyname")).alias("_name")
    names = crosswalk.where("admin2 is not null").groupBy("stname", named)
    names = names.agg(F.sort_array(F.collect_set("admin2")).alias("report_names"))
    lines = filter_scoped_names(population, "ctyname", "stname", rules).distinct().withColumn("_name", named)
    lines = lines.join(names, ["stname", "_name"], "left").select(each.alias("_rule"), "*")
    picked = lines.where((F.col("stname") == F.col("_rule.parent")) & F.lower("ctyname").contains(F.col("_rule.needle")))
    wanted = population.sparkSession.range(1).select(each.alias("r")).select("r.*")
    picked = picked.select("_rule.*", "geo_id", "sumlev", "ctyname", F.col("popestimate2019").alias("population"), "report_names", F.lit(True).alias("_line"))
    found = F.coalesce(F.size("report_names"), F.lit(0))
    status = F.when(F.col("_line").isNull(), "no_lines").when(F.col("report_names").isNull(), "unmapped").when(found == 1, "mapped").otherwise("ambiguous")
    return wanted.join(picked, ["needle", "parent"], "left").select(
        "needle", "parent", "geo_id", "sumlev", "ctyname", "population",
        F.coalesce("report_names", F.array().cast("array<string>")).alias("report_names"), status.alias("status"),
    )


def unit_report_names(crosswalk: DataFrame) -> DataFrame:
    """Per crosswalk unit (geo_id): its report name when it has exactly one, else nothing."""
    return (
        crosswalk.groupBy("geo_id")
        .agg(
            F.min("admin2").alias("admin2"),
            F.max("admin2").alias("_max"),
            F.min("stname").alias("province_state"),
        )
        .where(F.col("admin2").isNotNull() & (F.col("admin2") == F.col("_max")))
        .drop("_max")
    )


def merge_member_populations(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Population per report name, folding member units (e.g. independent cities) into it.

    Units with no single report name are left out; repeated deliveries of a population
    line count once; ``members`` counts the units mapped to the name.
    """
    units = unit_report_names(crosswalk)
    lines = population.dropDuplicates().select("geo_id", "popestimate2019")
    return (
        units.join(lines, "geo_id", "left")
        .groupBy("admin2", "province_state")
        .agg(
            F.sum("popestimate2019").alias("population"),
            F.countDistinct("geo_id").alias("members"),
        )
    )


def merged_populations(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Population per report name (as merge_member_populations) without the member count,
    which would add a distinct-count aggregation that denominators do not need."""
    units = unit_report_names(crosswalk)
    lines = population.dropDuplicates().select("geo_id", "popestimate2019")
    return (
        units.join(lines, "geo_id", "left")
        .groupBy("admin2", "province_state")
        .agg(F.sum("popestimate2019").alias("population"))
    )


def jurisdiction_populations(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Merged populations keyed like the report side: trimmed, NFC-folded, lower-cased.

    Spellings that collapse to one key are added together, so the result is unique on
    (admin2, province_state) and safe to join to one row per jurisdiction and day.
    """
    merged = merged_populations(population, crosswalk)
    keyed = merged.select(
        canonical_name("admin2").alias("admin2"),
        canonical_name("province_state").alias("province_state"),
        "population",
    )
    return keyed.groupBy("admin2", "province_state").agg(F.sum("population").alias("population"))


def entity_denominators(
    population: DataFrame, crosswalk: DataFrame, rules: tuple[NameRule, ...] = CAPITAL_AREA_RULES
) -> DataFrame:
    """One population per selected reporting entity.

    Lines are selected by the name rules, each takes its single crosswalk report name
    (the job fails naming any selected line without one), and distinct lines that share
    a report name and state are added, so an independent city folds into its county.
    """
    selected = filter_scoped_names(population, "ctyname", "stname", rules)
    labelled = require_mapped(crosswalk_names(selected, crosswalk))
    return labelled.groupBy(F.col("admin2"), F.col("stname").alias("province_state")).agg(
        F.sum("popestimate2019").alias("population"), F.count(F.lit(1)).alias("lines")
    )


def crosswalk_labels(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every distinct population line with its report name and mapping status."""
    return crosswalk_names(population, crosswalk).select(
        "geo_id", "sumlev", "ctyname", "stname", "admin2", "status"
    )


def crosswalk_conflicts(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Units whose crosswalk mapping is missing, nameless or ambiguous.

    Units are county-level population lines and every crosswalk geo_id.
    """
    pop_units = population.groupBy("geo_id").agg(
        F.min("ctyname").alias("p_ctyname"),
        F.min("stname").alias("p_stname"),
        F.max(F.col("sumlev") == "050").alias("_county"),
    )
    first_row = F.min_by(F.struct("ctyname", "stname"), "ctyname")
    cw = crosswalk.groupBy("geo_id").agg(
        F.array_sort(F.collect_set("admin2")).alias("admin2_values"),
        first_row.alias("_first"),
    )
    units = pop_units.join(cw, "geo_id", "full").where(
        F.col("_county") | F.col("_first").isNotNull()
    )
    n = F.size(F.coalesce(F.col("admin2_values"), F.array().cast("array<string>")))
    problem = (
        F.when(F.col("_first").isNull(), F.lit("missing"))
        .when(n == 0, F.lit("no_name"))
        .when(n >= 2, F.lit("ambiguous"))
    )
    return units.select(
        "geo_id",
        F.coalesce("p_ctyname", "_first.ctyname").alias("ctyname"),
        F.coalesce("p_stname", "_first.stname").alias("stname"),
        problem.alias("problem"),
        F.coalesce(F.col("admin2_values"), F.array().cast("array<string>")).alias("admin2_values"),
    ).where(F.col("problem").isNotNull())


def override_entity_population(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace chosen entities' populations with supplied totals; flag which were replaced."""
    return override_values(
        base.select("admin2", "province_state", "population"),
        overrides.select("admin2", "province_state", "population"),
        ["admin2", "province_state"],
        "population",
    )


def state_populations(population: DataFrame) -> DataFrame:
    """State-level (sumlev '040') populations keyed by folded state name."""
    lines = population.where(F.col("sumlev") == "040").dropDuplicates()
    return lines.groupBy(canonical_name("stname").alias("province_state")).agg(
        F.sum("popestimate2019").alias("population")
    )


# Runners: read the input tables of one data folder and return the job's result.


def run_population_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_totals_by_name(Tables(spark, data_dir).county_population)


def run_population_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_grand_total(Tables(spark, data_dir).county_population)


def run_merge_member_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge_member_populations(t.county_population, t.county_crosswalk)


def run_entity_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return entity_denominators(t.county_population, t.county_crosswalk)


def run_crosswalk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crosswalk_labels(t.county_population, t.county_crosswalk)


def run_crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crosswalk_conflicts(t.county_population, t.county_crosswalk)


def run_scoped_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = Tables(spark, data_dir).county_population
    return filter_scoped_names(pop, "ctyname", "stname", CAPITAL_AREA_RULES)


def run_entity_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return entity_rule_preview(t.county_population, t.county_crosswalk)
