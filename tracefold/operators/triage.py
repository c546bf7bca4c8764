"""What the logs knew of an error before it was raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(errors: DataFrame, entries: DataFrame) -> DataFrame:
    """``(error_id, raised_at, seen, first_seen, last_seen)``: the log entries with each error's trace that came earlier.

    ``errors`` have ``error_id``, ``raised_at`` and ``trace``, ``entries``
    have ``ts`` and ``body``. Entries are counted by hour first. An error then
    needs the sum of the hours before and the entries of its own hour, so that
    no task has to sort all entries of a frequent trace.
    """
    digest = lambda body: F.sha2(body.cast("binary"), 256).alias("digest")
    asked = errors.select(digest(F.concat(F.lit(" ERROR "), "trace")), F.col("raised_at").alias("at"), "error_id", F.lit(0).alias("n"))
    logged = entries.select(digest(F.col("body")), F.col("ts").alias("at")).groupBy("digest", "at").agg(F.count("*").alias("n"))
    logged = logged.join(asked.select("digest").distinct(), "digest", "left_semi")
    events = asked.unionByName(logged, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    time = F.when(F.col("n") > 0, F.col("at"))

    by_hour = events.groupBy("digest", "hour").agg(F.sum("n").alias("n"), F.min(time).alias("first"), F.max(time).alias("last"))
    earlier = Window.partitionBy("digest").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = by_hour.select("digest", "hour", *(f(name).over(earlier).alias(f"{name}_before") for f, name in ((F.sum, "n"), (F.min, "first"), (F.max, "last"))))

    # At the same time, errors come first: an entry counts only if it is earlier.
    inside = Window.partitionBy("digest", "hour").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("error_id", "digest", "hour", "at", F.sum("n").over(inside).alias("n"), F.min(time).over(inside).alias("first"), F.max(time).over(inside).alias("last"))
    found = counted.where("error_id IS NOT NULL").join(hours, ["digest", "hour"])
    return found.select(
        "error_id", F.col("at").alias("raised_at"), (F.coalesce("n_before", F.lit(0)) + F.col("n")).alias("seen"),
        F.least("first_before", "first").alias("first_seen"), F.greatest("last_before", "last").alias("last_seen"),
    )
