"""The place of every row in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables

_IN_PARTITION = (1 << 33) - 1


def ranked(frame: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """The rows with their place from 1 in ``order``, which should leave no ties.

    The sort deals the rows by ranges of the order, so equal keys can part and
    no task gets more than its share. Only the sizes of the ranges are summed
    up in one place.
    """
    numbered = frame.orderBy(*order).select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION)).alias("within"))
    stored = tables.keep(numbered, "sorted-rows")
    before, offsets = 0, []
    for row in stored.groupBy("range").agg(F.count("*").alias("n")).orderBy("range").collect():
        offsets.append((row["range"], before))
        before += row["n"]
    begins = frame.sparkSession.createDataFrame(offsets, "range int, before bigint")
    return stored.join(F.broadcast(begins), "range").withColumn(name, F.col("before") + F.col("within") + 1).drop("range", "within", "before")
