"""Connected components of a link table, entirely as joins and aggregates.

Alternates two steps until nothing changes: every node links its larger neighbours to its
smallest neighbour, then every node links all its smaller neighbours to the smallest of
them. Each step keeps the components and shortens paths, so a few rounds end in stars
around every component's smallest id. No neighbour list is ever gathered: a node with very
many links costs one partial minimum per task, and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.stored import stored


def _normalised(links: DataFrame) -> DataFrame:
    """Distinct (hi, lo) with hi > lo; loops and null ends go."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b) with at least one link.

    ``component`` is the smallest node reachable. Self links and links with a null end are
    ignored; repeated links count once; an empty table gives an empty result.
    """
    links = stored(_normalised(links), "components")
    before = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("mu"), F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, F.col("u") == F.col("mu")).select(
            F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("mu"), "m")
        small = large.join(lowest, F.col("hi") == F.col("mu")).select(
            F.explode(F.array(F.struct(F.col("hi").alias("hi"), F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        links = stored(small.select("e.*").where("hi > lo").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct())
        before = state
