"""A trace dictionary that stores most bodies as edits of another one.

Many traces differ in their first line only, or in a few line numbers. So of the
bodies with the same lines after the first, one is kept as the group's leader,
and the others store their first line. Leaders that differ only in numbers are
in turn stored as the changed lines of one of them, which is stored whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE, EDITED_LEADER, EDITED = 0, 1, 2  # how many steps lie between a stored body and a whole one


def _digest(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def shrink(bodies: DataFrame) -> DataFrame:
    """The stored form of distinct bodies: ``(id, steps, base, body, edits)``.

    ``id`` is the SHA-256 of the body. A whole one has its ``body``. Others
    have the id of their ``base`` and ``edits``, its changed lines by number.
    """
    texts = bodies.select("body", _digest("body").alias("id"), F.instr("body", "\n").alias("cut")).dropDuplicates(["id"])
    rest = F.when(F.col("cut") > 0, F.substr("body", F.col("cut") + 1))
    keyed = texts.select("id", "body", F.sha2(F.coalesce(rest, F.concat(F.lit("single line "), "id")).cast("binary"), 256).alias("rest"),
                         F.sha2(F.concat_ws(" ", F.size(F.split("body", "\n")), F.regexp_replace(F.coalesce(rest, "body"), "[0-9]+", "0")).cast("binary"), 256).alias("shape"))
    leaders = keyed.groupBy("rest").agg(F.min("id").alias("leader"))
    bases = keyed.join(leaders, F.col("id") == F.col("leader"), "left_semi").groupBy("shape").agg(F.min("id").alias("whole"))
    placed = keyed.join(leaders, "rest").join(bases, "shape")
    steps = F.when(F.col("id") == F.col("whole"), WHOLE).when(F.col("id") == F.col("leader"), EDITED_LEADER).otherwise(EDITED)
    base = F.when(steps == EDITED_LEADER, F.col("whole")).when(steps == EDITED, F.col("leader"))
    placed = placed.select("id", "body", steps.alias("steps"), base.alias("base"))
    origin = keyed.select(F.col("id").alias("base"), F.col("body").alias("base_body"))
    lines, base_lines = F.split("body", "\n"), F.split("base_body", "\n")
    numbered = F.transform(lines, lambda line, k: F.struct(k.alias("key"), line.alias("value")))
    changed = F.filter(numbered, lambda line: ~F.get(base_lines, line["key"]).eqNullSafe(line["value"]))
    stored = placed.join(origin, "base", "left")
    return stored.select("id", "steps", "base", F.when(F.col("steps") == WHOLE, F.col("body")).alias("body"),
                         F.when(F.col("steps") > WHOLE, F.map_from_entries(changed)).alias("edits"))


def restore(stored: DataFrame) -> DataFrame:
    """``(id, body, stored_bytes)`` of every body of :func:`shrink`."""
    size = F.coalesce(F.octet_length("body"), F.aggregate(F.map_values("edits"), F.lit(0), lambda total, line: total + F.octet_length(line)))
    sized = stored.select("id", "steps", "base", "body", "edits", size.cast("bigint").alias("stored_bytes"))
    whole = sized.where(F.col("steps") == WHOLE).select("id", "body", "stored_bytes")
    for step in (EDITED_LEADER, EDITED):
        origin = whole.select(F.col("id").alias("base"), F.col("body").alias("base_body"))
        edited = sized.where(F.col("steps") == step).drop("body").join(origin, "base")
        lines = F.transform(F.split("base_body", "\n"), lambda line, k: F.coalesce(F.try_element_at("edits", k), line))
        whole = whole.unionByName(edited.select("id", F.array_join(lines, "\n").alias("body"), "stored_bytes"))
    return whole
