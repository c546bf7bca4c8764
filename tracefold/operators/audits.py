"""Audits of what the reduction loses or duplicates.

The store is lossy by design: date texts that several messages share keep only
the latest fingerprint, colliding bodies overwrite each other, and bodies can
be left with no occurrence pointing to them. These jobs measure each loss from
the entries, and check the delivery layer for repeated records and files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.text import malformed_reason, utf8_length
from tracefold.operators.reduce import reduce_to_kv


def collision_audit(entries: DataFrame, message_id: Sequence[str] = ("file_name", "seq")) -> DataFrame:
    """Fingerprints shared by different bodies: ``(fingerprint, bodies, messages)``.

    Distinct bodies are counted by grouping on ``(fingerprint, body)``, which
    partial aggregation collapses map-side, so a hot trace ships one body per
    task. Messages are counted separately over the narrow
    ``(fingerprint, *message_id)`` projection, where identical repeated rows
    count once. The two per-fingerprint results are joined on the few
    fingerprints that collide.
    """
    bodies = (
        entries.select("fingerprint", "body").distinct()
        .groupBy("fingerprint").agg(F.count(F.lit(1)).alias("bodies"))
        .filter(F.col("bodies") >= 2)
    )
    ids = [c for c in message_id if c in entries.columns]
    counted = entries.select("fingerprint", *ids).distinct().groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return bodies.join(counted, "fingerprint").select("fingerprint", "bodies", "messages")


def overwrite_audit(entries: DataFrame) -> DataFrame:
    """Date texts shared by several messages: ``(date_key, messages, fingerprints, kept)``."""
    per_seq = entries.groupBy("date_key", "seq").agg(F.max("fingerprint").alias("fingerprint"))
    per_key = per_seq.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("fingerprint").alias("fingerprints"),
        F.max_by("fingerprint", "seq").alias("kept"),
    )
    return per_key.filter(F.col("messages") >= 2)


def orphan_bodies(occurrences: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary bodies that no occurrence points to any more.

    The occurrence side is reduced to its distinct fingerprints before the anti
    join, so a hot fingerprint is one row there.
    """
    pointed = occurrences.select("fingerprint").distinct()
    return dictionary.select("fingerprint", "body").join(pointed, "fingerprint", "left_anti")


def reduction_ratio(entries: DataFrame, message_id: Sequence[str] = ("file_name", "seq")) -> DataFrame:
    """Bytes stored by the reduced store against the bytes of the kept input messages.

    Input bytes count each message once (identical repeated rows are
    collapsed over a narrow ``(*message_id, bytes)`` projection); the store is
    reduced from all entries, where copies change nothing. Both sums come
    from one aggregation over a tagged union, so the one-row result needs no
    join.
    """
    ids = [c for c in message_id if c in entries.columns]
    size = utf8_length(F.col("date_key")) + utf8_length(F.col("body")) + F.lit(1)
    message_bytes = entries.select(*ids, size.alias("bytes")).distinct().select(
        F.lit("input").alias("side"), "bytes"
    )
    store_bytes = reduce_to_kv(entries).select(
        F.lit("stored").alias("side"),
        (utf8_length(F.col("key")) + F.coalesce(utf8_length(F.col("value")), F.lit(0))).alias("bytes"),
    )
    sums = message_bytes.unionByName(store_bytes).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "input", F.col("bytes"))), F.lit(0)).cast("bigint").alias("input_bytes"),
        F.coalesce(F.sum(F.when(F.col("side") == "stored", F.col("bytes"))), F.lit(0)).cast("bigint").alias("stored_bytes"),
    )
    return sums.withColumn("ratio", F.try_divide("stored_bytes", "input_bytes"))


def resent_files(log_files: DataFrame) -> DataFrame:
    """Landed files whose lines were already delivered under another name: ``(file_name, lines, repeated)``.

    A line is a repeat when the same ``seq`` sits in a file with a smaller
    ``(file_modified, file_name)``. The narrow ``(seq, file_name,
    file_modified)`` rows are hash-partitioned by ``seq`` once; removing
    copies and finding each ``seq``'s first file then need no further
    shuffle, and the per-file counts aggregate map-side.
    """
    lines = (
        log_files.select("seq", "file_name", "file_modified").repartition("seq").dropDuplicates(["seq", "file_name"])
    )
    first = F.min(F.struct("file_modified", "file_name")).over(Window.partitionBy("seq"))
    marked = lines.withColumn("earlier", F.struct("file_modified", "file_name") > first)
    per_file = marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("earlier")).alias("repeated")
    )
    return per_file.filter(F.col("repeated") > 0)


def redelivery_report(records: DataFrame) -> DataFrame:
    """Records delivered more than once, per topic and partition."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_offsets")
    )
    return per_partition.withColumn("repeated", F.col("records") - F.col("distinct_offsets"))


def quarantine_summary(rows: DataFrame, source: Sequence[str] = ("file_name",)) -> DataFrame:
    """Malformed messages per source and reason: ``(*source, reason, messages)``.

    ``rows`` carries ``seq``, ``message`` and the ``source`` columns. Messages
    are counted once per ``seq``; only the malformed few are shuffled.
    """
    bad = rows.select(*source, "seq", malformed_reason(F.col("message")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return bad.groupBy(*source, "reason").agg(F.count_distinct("seq").alias("messages"))
