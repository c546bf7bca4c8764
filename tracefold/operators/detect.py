"""Detectors: heavy hitters, late arrivals, near-duplicate traces and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import evaluated_once, parse_lenient_12h

# --- heavy hitters ---------------------------------------------------------

def approx_top_traces(entries: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Heavy traces and estimated counts in one pass with bounded memory.

    Spark's ``approx_top_k`` keeps at most ``tracked`` counters a task and
    merges them; the total comes from the same aggregation. A trace is
    reported when its estimate reaches ``report_share`` of the total: with the
    defaults, every trace with at least 1% of the entries is reported and none
    under 0.5% is.
    """
    most = int(1 / report_share) + 1  # no more traces can reach the share
    summary = entries.agg(F.expr(f"approx_top_k(fingerprint, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    heavy = summary.select(F.explode("top").alias("trace"), "total")
    return heavy.where(F.col("trace.count") >= F.col("total") * report_share).select(
        F.col("trace.item").alias("fingerprint"), F.col("trace.count").cast("bigint").alias("est_count")
    )


# --- late arrivals ---------------------------------------------------------

_TWELVE_HOURS_S = 12 * 3600


def message_time(date_key):
    """The message's own time, read leniently from its date text (``[`` removed); null when unparsed."""
    return parse_lenient_12h(F.regexp_replace(date_key, r"^\[", ""))


def _two_readings(date_key):
    """Whether the hour of a date text stands for morning and afternoon: 1 to 12."""
    hour = F.try_to_number(F.regexp_extract(date_key, r"^\[?\d+-\d+-\d+ (\d{1,6})", 1), F.lit("999999"))
    return F.coalesce(evaluated_once(hour, lambda number: number.between(1, 12)), F.lit(False))


def event_time(date_key, ts):
    """When a message was logged: the latest reading of its date that is not after the record time ``ts``.

    If both readings are after it, the earlier one. Null for a text that does
    not start with ``[`` and a date.
    """
    morning = F.when(date_key.startswith("["), message_time(date_key))
    half_day = F.expr("INTERVAL 12 HOURS")
    return evaluated_once(morning, lambda time: F.when((time + half_day <= ts) & _two_readings(date_key), time + half_day).otherwise(time))


def _delay_seconds(clock_skew_seconds: int):
    """Whether the afternoon reading of the message's date applies, and the delay from it to the record time.

    Hours 1 to 12 stand for two instants, twelve hours apart; the later one
    applies unless it is after the record time. Other hours have one reading.
    """
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("message_time"))) / F.lit(1_000_000)
    slack = float(clock_skew_seconds)
    later = _two_readings(F.col("date_key")) & (gap >= _TWELVE_HOURS_S - slack)
    return later, F.when(later, gap - _TWELVE_HOURS_S).when(gap >= -slack, gap)


def delay_by_partition(
    records: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000, clock_skew_seconds: int = 60
) -> DataFrame:
    """Per topic and partition: records judged, delay quantiles and the maximum delay, in seconds.

    ``records`` is shaped as for :func:`late_messages`. Quantiles come from
    ``percentile_approx`` (bounded summaries per task, rank error about
    ``1 / accuracy``); the maximum is exact. A busy partition is one group,
    but both aggregates are partial, so it costs one summary per task.
    """
    _, delay = _delay_seconds(clock_skew_seconds)
    judged = records.filter(F.col("message_time").isNotNull()).select("topic", "partition", delay.alias("delay"))
    judged = judged.filter(F.col("delay").isNotNull())
    summary = judged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay", list(quantiles), accuracy).alias("q"),
        F.max("delay").alias("max_delay"),
    )
    named = [F.col("q")[i].cast("bigint").alias(f"p{int(round(q * 100))}_delay_s") for i, q in enumerate(quantiles)]
    return summary.select("topic", "partition", "records", *named, F.col("max_delay").cast("bigint").alias("max_delay_s"))


def late_messages(records: DataFrame, min_delay_seconds: int = 3600, clock_skew_seconds: int = 60) -> DataFrame:
    """Records that arrived at least ``min_delay_seconds`` after the time in their message.

    ``records`` carries ``topic, partition, offset, date_key, message_time,
    ts``: the date text of each message, its lenient reading
    (:func:`message_time`) and the record time. The date is on a 12-hour
    clock with no AM/PM mark, so hours 1 to 12 stand for two instants twelve
    hours apart. The delay is measured from the latest of them that is not
    after the record time (allowing ``clock_skew_seconds`` of skew), which is
    a lower bound of the true delay. Dates that do not parse are not judged.

    Callers read the date before any shuffle, so the reading is a plain column
    here and the filters below cannot repeat it.
    """
    later, delay = _delay_seconds(clock_skew_seconds)
    judged = records.filter(F.col("message_time").isNotNull()).withColumn("delay", delay)
    late = judged.filter(F.col("delay") >= min_delay_seconds)
    return late.select(
        "topic", "partition", "offset", "date_key",
        F.when(later, F.col("message_time") + F.expr("INTERVAL 12 HOURS"))
        .otherwise(F.col("message_time")).alias("message_time"),
        F.col("ts").alias("record_time"), F.col("delay").cast("bigint").alias("delay_seconds"),
    )


# --- near-duplicate traces -------------------------------------------------

def trace_signature(body):
    """Body with line numbers, line endings and exception messages taken out.

    Frames ``at a.B.c(File.java:123)`` lose the line number, CRLF becomes LF,
    and header or ``Caused by:`` lines keep only the exception class. Traces
    with the same signature are the same underlying error.
    """
    text = F.regexp_replace(body, r"\r\n?", "\n")
    text = F.regexp_replace(text, r"^ (ERROR|WARN) ", "")
    text = F.regexp_replace(text, r"(\.[A-Za-z0-9_$]+):\d+\)", "$1)")
    text = F.regexp_replace(text, r"(?m)^(?!Caused by: [^:\n]*$)((?:Caused by: )?[^\t\n:][^:\n]*): .*$", "$1")
    text = F.regexp_replace(text, r"\.\.\. \d+ more", "... more")
    return F.regexp_replace(text, r"[ \t]+\n", "\n")


def near_duplicate_groups(entries: DataFrame) -> DataFrame:
    """Per fingerprint, the cluster of near-identical traces it belongs to.

    ``(fingerprint, group_id, exception, group_fingerprints, group_messages)``:
    ``group_id`` is the 64-bit hash of the signature, ``exception`` its first
    line. The signature is computed once per distinct trace, from the body the
    dictionary keeps for it, not once per message; message counts come from a
    separate count of distinct ``seq`` per fingerprint. Groups are counted in
    an aggregation and joined back, so no task holds all traces of a group.
    """
    latest = entries.groupBy("fingerprint").agg(F.max_by("body", "seq").alias("body"))
    signed = latest.select("fingerprint", trace_signature(F.col("body")).alias("signature")).select(
        "fingerprint", F.xxhash64("signature").alias("group_id"),
        F.substring_index("signature", "\n", 1).alias("exception"),
    )
    counted = entries.groupBy("fingerprint").agg(F.count_distinct("seq").alias("messages"))
    members = signed.join(counted, "fingerprint")
    groups = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_fingerprints"), F.sum("messages").cast("bigint").alias("group_messages")
    )
    return _with_group(members, groups).select("fingerprint", "group_id", "exception", "group_fingerprints", "group_messages")


def _with_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Each member with the columns of its group.

    The join is on the group as text, so that both sides are shuffled and
    adaptive execution can split a group that most traces belong to.
    """
    groups = groups.withColumn("of", F.col("group_id").cast("string")).drop("group_id")
    return members.withColumn("of", F.col("group_id").cast("string")).join(groups, "of").drop("of")


def new_variants_per_day(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """Per UTC day: traces first seen that day, split into new errors and new variants of old ones.

    ``(day, new_fingerprints, new_errors, new_variants)``. A variant is a
    fingerprint whose near-duplicate signature already belonged to a
    fingerprint first seen earlier: the same error after a change of line
    numbers, line endings or message values. Each trace is reduced to one row
    (first time, latest body) before its signature is computed.
    """
    per_fp = entries.groupBy("fingerprint").agg(F.min(ts).alias("first_ts"), F.max_by("body", "seq").alias("body"))
    signed = per_fp.select("fingerprint", "first_ts", F.xxhash64(trace_signature(F.col("body"))).alias("group_id"))
    groups = signed.groupBy("group_id").agg(F.min("first_ts").alias("group_first"))
    marked = _with_group(signed, groups).withColumn("variant", F.col("first_ts") > F.col("group_first"))
    per_day = marked.groupBy(F.to_date("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("new_fingerprints"), F.count_if(F.col("variant")).alias("new_variants")
    )
    return per_day.select(
        "day", "new_fingerprints", (F.col("new_fingerprints") - F.col("new_variants")).alias("new_errors"), "new_variants"
    )


# --- spikes ----------------------------------------------------------------

def error_spikes(
    entries: DataFrame,
    ts: str = "ts",
    bucket_seconds: int = 600,
    history_seconds: int = 86_400,
    factor: float = 4.0,
    min_count: int = 5,
    min_history_seconds: int = 21_600,
) -> DataFrame:
    """Buckets where a trace occurs far more often than its learned usual rate.

    Entries are counted per (fingerprint, bucket). The usual rate is the
    trace's mean count per bucket over the preceding ``history_seconds``
    (buckets without entries count as zero, but only since the first entry of
    any trace); a bucket is flagged when its count reaches ``min_count`` and
    ``factor`` times that rate. Nothing is flagged in the first
    ``min_history_seconds``, when no rate is known yet. The history
    window is a range frame over one trace's buckets, so a task holds at most
    the buckets of one trace, a number bounded by the time span, not by rows.
    """
    bucket = F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds) * bucket_seconds
    counts = entries.groupBy("fingerprint", bucket.alias("bucket_s")).agg(F.count(F.lit(1)).alias("count"))
    history = Window.partitionBy("fingerprint").orderBy("bucket_s").rangeBetween(-history_seconds, -1)
    begin = counts.select(F.min("bucket_s")).scalar()
    seen = F.least(F.lit(history_seconds), F.col("bucket_s") - begin) / bucket_seconds
    rated = counts.withColumn("before", F.coalesce(F.sum("count").over(history), F.lit(0))).withColumn("buckets", seen)
    rated = rated.where(F.col("buckets") >= min_history_seconds / bucket_seconds)
    rated = rated.withColumn("expected", F.col("before") / F.col("buckets"))
    usual = F.greatest("expected", 1 / F.col("buckets"))
    flagged = rated.where((F.col("count") >= min_count) & (F.col("count") >= factor * usual))
    return flagged.select(
        F.timestamp_seconds("bucket_s").alias("window_start"),
        F.timestamp_seconds(F.col("bucket_s") + bucket_seconds).alias("window_end"),
        "fingerprint", "count", F.round("expected", 4).alias("expected"),
    )

