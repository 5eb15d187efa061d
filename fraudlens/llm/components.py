"""Connected components of a link table, by star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id (``a``, ``b`` bigint).

    Returns ``id``, ``component``. Each round hangs the larger neighbours of an id on
    the smallest one, then the smaller neighbours too, until only stars remain; the
    number of rounds grows with the logarithm of the longest chain. Only a count and a
    checksum a round reach the driver. Repeated links count once, links of an id to
    itself not at all, and an empty table gives an empty result.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = store(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        down = large.join(low, "a")
        small = down.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            down.select("a", F.col("low").alias("b"))
        )
        edges = store(small.where("a > b").distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
