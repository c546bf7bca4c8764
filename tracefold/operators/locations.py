"""Which code the errors pass through, from the frames of their stack traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frame's line starts with a tab and "at "; its location ends at the parenthesis.
FRAME = r"(?:^|[\r\n])\tat ([^(\r\n]*)"


def code_locations(entries: DataFrame) -> DataFrame:
    """``(location, entries, thrown, bodies)`` from one ``body`` per message.

    ``entries`` counts the messages with a frame at the location, ``thrown``
    those whose first frame it is, ``bodies`` the distinct traces. Frames are
    cut from each distinct trace once, however often it occurs.
    """
    bodies = entries.groupBy("body").agg(F.count(F.lit(1)).alias("messages"))
    framed = bodies.select("messages", F.regexp_extract_all("body", F.lit(FRAME), 1).alias("frames"))
    rows = framed.select("messages", F.get("frames", F.lit(0)).alias("first"), F.explode(F.array_distinct("frames")).alias("location"))
    thrown = F.when(F.col("location") == F.col("first"), F.col("messages")).otherwise(0)
    return rows.groupBy("location").agg(
        F.sum("messages").alias("entries"), F.sum(thrown).alias("thrown"), F.count(F.lit(1)).alias("bodies")
    )
