"""An archive that keeps every distinct trace and every occurrence.

The plain store keeps one body per fingerprint and one fingerprint per date
text. Here bodies that share a fingerprint are told apart by a ``variant``, and
each message has its own occurrence, so that both tables together give back all
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_bodies(entries: DataFrame) -> DataFrame:
    """``(fingerprint, variant, body, messages)``: each distinct body once.

    Variants count from 0 by the lowest ``seq`` of each body, then by its text.
    """
    bodies = entries.groupBy("fingerprint", "body").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("messages"))
    place = F.row_number().over(Window.partitionBy("fingerprint").orderBy("first", "body")) - 1  # the few bodies that collide
    return bodies.select("fingerprint", place.cast("int").alias("variant"), "body", "messages")


def occurrences(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(seq, date_key, fingerprint, variant)`` of every message."""
    known = dictionary.select("fingerprint", "variant", F.sha2("body", 256).alias("digest"))
    found = entries.withColumn("digest", F.sha2("body", 256)).join(known, ["fingerprint", "digest"])
    return found.select("seq", "date_key", "fingerprint", "variant")


def restore(occurrence_table: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(seq, message)`` of every archived message."""
    joined = occurrence_table.join(dictionary, ["fingerprint", "variant"])
    return joined.select("seq", F.concat("date_key", F.lit("]"), "body").alias("message"))
