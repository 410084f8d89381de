"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reached) of every id in ``links`` (``a``, ``b``) that has a partner.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, the smallest id it knows. All links end up pointing at their component's smallest id. No step
    gathers a node's neighbours: each is a minimum by key and a join, so popular nodes do no harm.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state, pairs = None, stored(pairs, "links")
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.union(least).distinct(), "links")
        last, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if last == state:
            roots = pairs.select(F.col("v").alias("id")).distinct()
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("id", "id"))
