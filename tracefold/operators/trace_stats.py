"""Statistics over the entries: which traces occur, how often, since when.

Counts come from the entries, never from the occurrence index, which loses
every message whose date text was later reused. A message is identified by its
``seq``; a resent file repeats ``seq`` values and does not add to any count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.text import first_line, utf8_length


def fingerprint_counts(entries: DataFrame) -> DataFrame:
    """``(fingerprint, occurrences)``: distinct ``seq`` per fingerprint.

    Counting distinct ``seq`` is a two-level aggregation keyed first by
    ``(fingerprint, seq)``, so the hot trace spreads over all reducers in the
    first level and is one partial row per task in the second.
    """
    return entries.groupBy("fingerprint").agg(F.count_distinct("seq").alias("occurrences"))


def first_last_seen(entries: DataFrame) -> DataFrame:
    """First and last message of each trace in arrival order, with their date texts."""
    return entries.groupBy("fingerprint").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("date_key", "seq").alias("first_date_key"),
        F.max_by("date_key", "seq").alias("last_date_key"),
    )


def top_traces(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent traces: ``(rank, fingerprint, occurrences, body)``.

    Ties go to the smaller fingerprint. Counting shuffles only
    ``(fingerprint, seq)`` pairs; the top-k is a per-partition take-ordered
    merged from ``k`` rows per partition. The ``k`` winners are written once
    (a checkpoint of at most ``k`` rows), so the count is not computed again
    for the two uses below. Bodies are then fetched for the winners only:
    they are broadcast as a semi-join filter, and the latest body per winner
    is aggregated map-side.
    """
    order = [F.col("occurrences").desc(), F.col("fingerprint").asc()]
    top = fingerprint_counts(entries).orderBy(*order).limit(k).checkpoint()
    bodies = (
        entries.join(F.broadcast(top.select("fingerprint")), "fingerprint", "left_semi")
        .groupBy("fingerprint")
        .agg(F.max_by("body", "seq").alias("body"))
    )
    ranked = top.join(F.broadcast(bodies), "fingerprint", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    return ranked.select(F.col("rank").cast("int"), "fingerprint", "occurrences", "body")


def hourly_counts(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """``(hour, fingerprint, entries)`` with the record time truncated to the hour (UTC)."""
    return entries.groupBy(F.date_trunc("hour", F.col(ts)).alias("hour"), "fingerprint").agg(
        F.count(F.lit(1)).alias("entries")
    )


def exception_of(body):
    """Exception named on the first line of a body, level removed, message dropped."""
    head = F.regexp_replace(first_line(body), r"^ (ERROR|WARN) ", "")
    return F.substring_index(head, ":", 1)


def exception_class_counts(entries: DataFrame) -> DataFrame:
    """``(exception, entries)``: distinct messages per exception class."""
    return entries.groupBy(exception_of(F.col("body")).alias("exception")).agg(
        F.count_distinct("seq").alias("entries")
    )


def trace_size_quantiles(
    entries: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    message_id: Sequence[str] = ("file_name", "seq"),
) -> DataFrame:
    """Approximate body-size quantiles in UTF-8 bytes, plus the exact maximum as ``q = 1.0``.

    Each message counts once: identical repeated rows are collapsed over the
    narrow ``(*message_id, size)`` projection. ``percentile_approx`` keeps a
    bounded summary per task (rank error about ``1 / accuracy``) and merges
    the summaries, so no task sees all sizes.
    """
    ids = [c for c in message_id if c in entries.columns]
    sizes = entries.select(*ids, utf8_length(F.col("body")).alias("size"))
    if ids:
        sizes = sizes.distinct()
    summary = sizes.agg(
        F.percentile_approx("size", list(quantiles), accuracy).alias("approx"), F.max("size").alias("max_size")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles], F.lit(1.0))
    values = F.concat(F.col("approx"), F.array(F.col("max_size")))
    return summary.select(F.inline(F.arrays_zip(qs.alias("q"), values.alias("size_bytes")))).select(
        F.col("q").cast("double"), F.col("size_bytes").cast("bigint")
    )


def first_seen(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """``(fingerprint, first_ts)``: the earliest record time of each trace."""
    return entries.groupBy("fingerprint").agg(F.min(ts).alias("first_ts"))


def new_fingerprints_per_day(known: DataFrame) -> DataFrame:
    """``(day, new_fingerprints)`` from the known traces and their first times."""
    return known.groupBy(F.to_date(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_fingerprints")
    )


def store_growth_per_day(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """``(day, new_fingerprints, new_date_keys, added_bytes)`` per UTC day of first appearance.

    A dictionary entry is new on the day of its trace's first entry and an
    occurrence key on the day of its date text's first entry; added bytes are
    the key and value bytes of those new rows as the first entry wrote them.
    Each entry becomes two small rows carrying only the size its key would
    add, so one aggregation over fixed-width buffers resolves both
    collections in a single scan and no trace text crosses the shuffle.
    """
    fp_text_len = F.length(F.col("fingerprint").cast("string"))
    first = F.struct(F.col(ts), F.col("seq"))
    pair = F.array(
        F.struct(
            F.lit("hashes").alias("collection"), F.col("fingerprint").cast("string").alias("key"),
            (F.lit(len("hashes:")) + fp_text_len + utf8_length(F.col("body"))).alias("bytes"),
        ),
        F.struct(
            F.lit("log").alias("collection"), F.col("date_key").alias("key"),
            (F.lit(len("log:")) + utf8_length(F.col("date_key")) + fp_text_len).alias("bytes"),
        ),
    )
    rows = entries.select(F.inline(pair), first.alias("first"))
    keys = rows.groupBy("collection", "key").agg(
        F.min("first").alias("first"), F.min_by("bytes", "first").alias("bytes")
    )
    return keys.groupBy(F.to_date(F.col("first").getField(ts)).alias("day")).agg(
        F.count_if(F.col("collection") == "hashes").alias("new_fingerprints"),
        F.count_if(F.col("collection") == "log").alias("new_date_keys"),
        F.sum("bytes").cast("bigint").alias("added_bytes"),
    )


def trace_lifetimes(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """``(fingerprint, first_ts, last_ts, active_hours, entries)`` per trace.

    Active hours are counted over the distinct (fingerprint, hour) pairs,
    which partial aggregation collapses map-side for hot traces.
    """
    hourly = entries.groupBy("fingerprint", F.date_trunc("hour", F.col(ts)).alias("hour")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("entries")
    )
    return hourly.groupBy("fingerprint").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("active_hours"), F.sum("entries").cast("bigint").alias("entries"),
    )


def occurrence_loss_by_hour(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """``(hour, entries, date_keys, lost)`` per hour of record time.

    ``date_keys`` counts distinct date texts among the hour's entries;
    ``lost`` is the entries the occurrence index cannot show because they
    share a date text with another entry of that hour.
    """
    per_key = entries.groupBy(F.date_trunc("hour", F.col(ts)).alias("hour"), "date_key").agg(
        F.count(F.lit(1)).alias("entries")
    )
    return per_key.groupBy("hour").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("date_keys")
    ).withColumn("lost", F.col("entries") - F.col("date_keys"))
