"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each link ``a``, ``b`` with ``a``'s value ``m`` in ``least``.

    The join is on a hash of ``a``. ``least`` is grouped by ``a`` itself, so
    Spark shuffles both sides and can split a node that many links share.
    """
    spread = least.select(F.xxhash64("a").alias("h"), F.col("a").alias("of"), "m")
    joined = links.withColumn("h", F.xxhash64("a")).join(spread, "h")
    return joined.where(F.col("a") == F.col("of")).select("a", "b", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that can be reached, for every node of the links ``a``, ``b``.

    Links are rewired towards smaller nodes until each component is a star:
    in turn, every node's larger neighbours are linked to its least neighbour,
    then its smaller ones. The number of rounds grows with the logarithm of
    the component's size. A link with a null end is ignored.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = tables.keep(links.distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _with_least(both, least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = _with_least(larger, least).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = tables.keep(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
