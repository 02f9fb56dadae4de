"""Joins that give population lines report names and series their denominators.

The dimension sides here (population lines, crosswalk rows, entity lists) are small;
Spark's adaptive execution measures them at run time and broadcasts them only when
they fall under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping a
sort-merge join otherwise. No join here is hinted blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.functions.names import name_key


def crosswalk_names(population: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Label every distinct population line with the report name the crosswalk gives it.

    A line's crosswalk rows share its exact ``stname`` and its ``ctyname`` up to case
    and outer spaces. ``status`` is 'mapped' with exactly one distinct non-NULL admin2,
    'unmapped' with none and 'ambiguous' with more; ``admin2`` is set only when mapped.
    """
    lines = population.dropDuplicates().withColumn("_name_key", name_key("ctyname"))
    names = (
        crosswalk.where(F.col("admin2").isNotNull())
        .select(F.col("stname").alias("_x_stname"), name_key("ctyname").alias("_x_key"), "admin2")
        .groupBy("_x_stname", "_x_key")
        .agg(F.min("admin2").alias("_min"), F.max("admin2").alias("_max"))
    )
    joined = lines.join(
        names,
        (lines["stname"] == names["_x_stname"]) & (lines["_name_key"] == names["_x_key"]),
        "left",
    )
    status = (
        F.when(F.col("_min").isNull(), F.lit("unmapped"))
        .when(F.col("_min") == F.col("_max"), F.lit("mapped"))
        .otherwise(F.lit("ambiguous"))
    )
    return (
        joined.withColumn("status", status)
        .withColumn("admin2", F.when(F.col("status") == "mapped", F.col("_min")))
        .drop("_name_key", "_x_stname", "_x_key", "_min", "_max")
    )


def require_mapped(labelled: DataFrame) -> DataFrame:
    """Fail the job, naming the line, when a selected line has no single report name.

    The check is an expression on ``admin2``, a column the result uses, so column
    pruning cannot remove it.
    """
    message = F.concat(
        F.lit("population line '"), F.coalesce(F.col("ctyname"), F.lit("NULL")), F.lit("', '"),
        F.coalesce(F.col("stname"), F.lit("NULL")), F.lit("' is "), F.col("status"),
        F.lit(" in the crosswalk"),
    )
    checked = F.when(F.col("status") == "mapped", F.col("admin2")).otherwise(F.raise_error(message))
    return labelled.withColumn("admin2", checked.cast("string"))


def override_values(
    df: DataFrame, overrides: DataFrame, on: list[str], col: str, flag: str = "overridden"
) -> DataFrame:
    """Replace ``col`` where ``overrides`` has the exact key, even by NULL; flag the rows.

    ``overrides`` must be unique on ``on``; keys it names that ``df`` lacks add nothing.
    """
    o = overrides.select(*on, F.col(col).alias("_override"), F.lit(True).alias("_hit"))
    joined = df.join(o, on, "left")
    return joined.select(
        *[c for c in df.columns if c != col],
        F.when(F.col("_hit"), F.col("_override")).otherwise(F.col(col)).alias(col),
        F.coalesce(F.col("_hit"), F.lit(False)).alias(flag),
    ).select(*df.columns, flag)


def restrict_to_entities(facts: DataFrame, entities: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Keep facts whose (fact column, entity column) pairs all match some entity row.

    A left semi join: each fact row appears once however many entity rows match, and
    NULL matches nothing.
    """
    cond = None
    for fact_col, entity_col in on:
        term = facts[fact_col] == entities[entity_col]
        cond = term if cond is None else cond & term
    return facts.join(entities, cond, "left_semi")


def attach_denominator(series: DataFrame, dims: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Look up each series row's population; ``dims`` must be unique on ``on``."""
    return series.join(dims, on, how)
