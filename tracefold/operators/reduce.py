"""The reduction: an occurrence index and a trace dictionary from the entries.

A trace seen a million times is stored once. Both collections are derived
independently from the entries, last write winning (highest ``seq``):

* occurrences: one fingerprint per date text. Messages that share a date text
  overwrite each other, so the index undercounts; count from the entries.
* dictionary: one body per fingerprint. Colliding bodies overwrite each other,
  and a body stays even when every occurrence pointing to it was overwritten.

Every aggregate here is decomposable (``max_by``/``max``), so Spark aggregates
partially before the shuffle: a hot trace costs one row per map task, not one
row per message, whatever its share of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions.keys import dictionary_key, occurrence_key


def build_occurrences(entries: DataFrame) -> DataFrame:
    """``(date_key, fingerprint, last_seq)``: per date text, the fingerprint of its latest message."""
    return entries.groupBy("date_key").agg(
        F.max_by("fingerprint", "seq").alias("fingerprint"), F.max("seq").alias("last_seq")
    )


def build_dictionary(entries: DataFrame) -> DataFrame:
    """``(fingerprint, body, last_seq)``: per fingerprint, the body of its latest message."""
    return entries.groupBy("fingerprint").agg(
        F.max_by("body", "seq").alias("body"), F.max("seq").alias("last_seq")
    )


def to_kv(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Both collections as prefixed text rows ``(key, value)`` in one key space."""
    occ = occurrences.select(
        occurrence_key(F.col("date_key")).alias("key"), F.col("fingerprint").cast("string").alias("value")
    )
    dic = dictionary.select(dictionary_key(F.col("fingerprint")).alias("key"), F.col("body").alias("value"))
    return occ.unionByName(dic)


def kv_candidates(entries: DataFrame) -> DataFrame:
    """Each entry as its two candidate store rows ``(key, value, seq)``.

    One pass over the entries feeds both collections: the scan and the
    fingerprint are computed once, and a single aggregation keyed by the store
    key resolves both.
    """
    fp_text = F.col("fingerprint").cast("string")
    pair = F.array(
        F.struct(occurrence_key(F.col("date_key")).alias("key"), fp_text.alias("value")),
        F.struct(dictionary_key(F.col("fingerprint")).alias("key"), F.col("body").alias("value")),
    )
    return entries.select(F.inline(pair), F.col("seq"))


def reduce_to_kv(entries: DataFrame) -> DataFrame:
    """The store as ``(key, value)`` rows: what the reduction leaves in the key-value store."""
    return kv_candidates(entries).groupBy("key").agg(F.max_by("value", "seq").alias("value"))


def restore_messages(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rebuild ``date_key + "]" + body`` for each occurrence from its dictionary body.

    One trace may own a large share of all occurrences. The join is therefore
    on the fingerprint as text: the dictionary, which is grouped by the
    fingerprint itself, is then shuffled like the occurrences, and adaptive
    execution can split the hot partition (or broadcast a dictionary whose
    measured size is small).
    """
    bodies = dictionary.select(F.col("fingerprint").cast("string").alias("of"), "body")
    joined = occurrences.withColumn("of", F.col("fingerprint").cast("string")).join(bodies, "of", "left")
    return joined.select(
        "date_key", "fingerprint", F.concat(F.col("date_key"), F.lit("]"), F.col("body")).alias("message")
    )
