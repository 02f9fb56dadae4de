"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.sources.checkpoints import stored


def _pull_to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node next to it or itself."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_m")).select(
        F.col("high").alias("_node"), F.least("high", "_m").alias("_least")
    )
    moved = both.join(smallest, both["high"] == smallest["_node"]).where("low > high")
    return moved.select(F.col("low").alias("high"), F.col("_least").alias("low")).distinct()


def _link_parents(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("_least"))
    own = smallest.select("high", F.col("_least").alias("low"))
    named = smallest.withColumnRenamed("high", "_node")
    others = links.join(named, links["high"] == named["_node"]).where("low > _least")
    return own.unionByName(others.select(F.col("low").alias("high"), F.col("_least").alias("low"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, itself included.

    ``links`` has long columns ``low`` < ``high``. Returns ``node`` and ``component`` for
    every node that isn't its component's smallest. Each pass alternates two steps that
    turn any component into a star around its smallest node in a number of passes that
    grows with the logarithm of its size; a pass is written to the shared folder, so
    neither the plan nor the driver grows.
    """
    state, links = None, stored(links, "links")
    while True:
        links = stored(_link_parents(_pull_to_smallest(links)), "component-links")
        before, state = state, links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high")), F.sum(F.col("low").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
