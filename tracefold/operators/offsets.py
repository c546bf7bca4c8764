"""Which broker records were already counted, as intervals of offsets.

A broker may deliver records again, even days later. Offsets within a partition
of a topic mostly follow each other, so the set of all that came is a few
intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "topic string, partition int, first bigint, last bigint"
BLOCK_BITS = 16  # offsets are put together in blocks first, so that a busy partition is sorted by many tasks


def held_words(records: DataFrame) -> DataFrame:
    """Which offsets came, 64 to a row: bit ``k`` of ``bits`` stands for offset ``64 * word + k``.

    Tasks sum up their own records first, so neither a shuffle nor a sort gets a row for each record.
    """
    bit = F.expr("shiftleft(1L, CAST(offset & 63 AS INT))")
    return records.groupBy("topic", "partition", F.shiftright("offset", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def intervals(records: DataFrame) -> DataFrame:
    """Runs of offsets without a gap (``SCHEMA``), cut at the ends of blocks."""
    places = "transform(filter(sequence(0, 63), k -> shiftright({0}, k) & 1 = 1), k -> 64 * word + k)"
    begins, ends = places.format("(bits & ~shiftleft(bits, 1))"), places.format("(bits & ~shiftrightunsigned(bits, 1))")
    runs = held_words(records).selectExpr("topic", "partition", f"inline(arrays_zip({begins}, {ends})) AS (first, last)")
    return merged(runs.withColumn("block", F.shiftright("first", BLOCK_BITS)), "block")


def merged(parts: DataFrame, *within: str) -> DataFrame:
    """Intervals that touch or overlap as one; with ``within``, only those equal in these columns."""
    keys = ["topic", "partition", *within]
    before = Window.partitionBy(*keys).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    begins = parts.withColumn("begins", F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("number", F.sum("begins").over(upto))
    joined = numbered.groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.select("topic", "partition", "first", "last")


def unseen(records: DataFrame, seen: DataFrame, once: bool = True) -> DataFrame:
    """Records outside all intervals of ``seen``, each once; without ``once``, copies among ``records`` stay.

    Intervals are looked up by block, so that the records of a busy partition
    never have to meet in one task.
    """
    blocks = F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS))
    known = seen.select(F.col("topic").alias("t"), F.col("partition").alias("p"), "first", "last", F.explode(blocks).alias("block"))
    same = (F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p")) & (F.shiftright("offset", BLOCK_BITS) == F.col("block"))
    new = records.join(known, same & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
    return new.dropDuplicates(["topic", "partition", "offset"]) if once else new
