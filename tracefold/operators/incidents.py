"""Incidents: the repeats of one error with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.operators.messages import RECORD_ID

PAUSE_MINUTES = 30  # a longer pause ends an incident
SCHEMA = "fingerprint int, begin struct<ts: timestamp, offset: bigint, topic: string, partition: int>, ended timestamp, entries bigint, message string"


def incidents(entries: DataFrame) -> DataFrame:
    """Incidents of record entries with ``date_key`` and ``body``, which may hold copies.

    Entries of one stretch of ``PAUSE_MINUTES`` belong together whatever lies
    around them. So they are counted first, and a hot error is a few rows a
    stretch. Only when the incidents are known is the first message of each
    fetched, so that no text is sorted that is not kept. A record without a
    partition or an offset cannot be fetched, and the stretch it begins is left out.
    """
    stretch = F.window("ts", f"{PAUSE_MINUTES} minutes").alias("stretch")
    once = entries.select("fingerprint", "ts", *RECORD_ID).dropDuplicates(list(RECORD_ID))
    parts = once.groupBy("fingerprint", stretch).agg(
        F.min(F.struct("ts", "offset", "topic", "partition")).alias("begin"), F.max("ts").alias("ended"), F.count("*").alias("entries")
    )
    whole = joined(parts.where("begin.topic IS NOT NULL AND begin.partition IS NOT NULL AND begin.offset IS NOT NULL"))
    messages = entries.select(*RECORD_ID, F.concat("date_key", F.lit("]"), "body").alias("message"))
    return _with_messages(whole, messages).dropDuplicates(list(RECORD_ID)).select("fingerprint", "begin", "ended", "entries", "message")


def _with_messages(whole: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the message of the record that each incident begins with. The incidents are looked up, so the messages are not sorted."""
    return messages.join(whole.hint("shuffle_hash"), [F.col(f"begin.{name}") == F.col(name) for name in RECORD_ID])


def joined(parts: DataFrame) -> DataFrame:
    """Parts with no longer pause between them than ``PAUSE_MINUTES`` as one incident, with the message of its first part if parts have one.

    What came before a part that starts an incident ends the incident before it.
    """
    order = Window.partitionBy("fingerprint").orderBy("begin")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = {
        "ended_before": F.max("ended").over(before), "entries_before": F.coalesce(F.sum("entries").over(before), F.lit(0)),
        "last_ended": F.max("ended").over(whole), "all_entries": F.sum("entries").over(whole),
    }
    pause = F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    starts = parts.select("fingerprint", "begin", "ended", "entries").withColumns(sums).where(F.col("ended_before").isNull() | (F.col("begin.ts") > F.col("ended_before") + pause))
    found = starts.withColumns({
        "ended": F.coalesce(F.lead("ended_before").over(order), "last_ended"),
        "entries": F.coalesce(F.lead("entries_before").over(order), "all_entries") - F.col("entries_before"),
    }).drop(*sums)
    if "message" not in parts.columns:
        return found
    messages = parts.select(*(F.col(f"begin.{name}").alias(name) for name in RECORD_ID), "message")
    return _with_messages(found, messages).select("fingerprint", "begin", "ended", "entries", "message")


def apart(new: DataFrame, known: DataFrame) -> DataFrame:
    """New incidents that no known one can be joined with."""
    pause = F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    of = known.select(F.col("fingerprint").alias("of"), F.col("begin.ts").alias("known_start"), F.col("ended").alias("known_end"))
    near = (F.col("begin.ts") <= F.col("known_end") + pause) & (F.col("known_start") <= F.col("ended") + pause)
    return new.join(of, (F.col("fingerprint") == F.col("of")) & near, "left_anti")
