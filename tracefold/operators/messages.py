"""From raw records to the entry table.

``records`` (broker-shaped) -> ``messages(seq, message)`` -> ``split`` ->
``entries(seq, date_key, body, fingerprint)``.

``seq`` is an orderable arrival position that makes "last write wins"
deterministic: a ``BIGINT`` for landed files and ``struct(offset, topic,
partition)`` for broker records, which compares offset first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.dates import format_12h, format_24h
from tracefold.functions.fingerprint import java_string_hash, xxhash64_fingerprint
from tracefold.functions.text import body_of, date_key_of, fail_on_malformed, has_bracket, malformed_reason

LOG_TOPICS = ("logs", "logs-retry")
RECORD_ID = ("topic", "partition", "offset")


def broker_seq() -> Column:
    """Arrival position of a broker record: highest offset wins, then topic, then partition."""
    return F.struct(F.col("offset"), F.col("topic"), F.col("partition"))


def to_messages(records: DataFrame) -> DataFrame:
    """Keep each record's value as message text, drop its key; one row per record."""
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("message"))


def decode_topics(records: DataFrame, topics: Sequence[str] = LOG_TOPICS, dedupe: bool = True) -> DataFrame:
    """Messages of the listed topics, one row per distinct (topic, partition, offset).

    Redelivered records are identical rows, so keeping any copy is exact.
    """
    decoded = to_messages(records.filter(F.col("topic").isin(list(topics))))
    return decoded.dropDuplicates(list(RECORD_ID)) if dedupe else decoded


def record_entries(
    records: DataFrame,
    topics: Sequence[str] = LOG_TOPICS,
    keep: Sequence[str] = (),
    dedupe: bool = True,
    watermark: str | None = None,
) -> DataFrame:
    """Entries of broker records: ``(topic, partition, offset, seq, ts, fingerprint, *keep)``.

    Records of the listed topics are split and fingerprinted, malformed ones
    dropped, with the record time as ``ts``; ``keep`` may add ``date_key``
    and ``body``. Redelivered copies are removed after the projection, so
    that shuffle carries a few fixed-width columns per record (plus the texts
    in ``keep``), not the whole record. On a stream, ``watermark`` bounds the
    deduplication state and is the watermark later window aggregations use.
    """
    picked = records.filter(F.col("topic").isin(list(topics)))
    msgs = picked.select(
        "topic", "partition", "offset", broker_seq().alias("seq"),
        F.col("value").cast("string").alias("message"), F.col("timestamp").alias("ts"),
    )
    entries = entries_of(msgs, "drop", keep=["topic", "partition", "offset", "ts"])
    entries = entries.select("topic", "partition", "offset", "seq", "ts", "fingerprint", *keep)
    if not dedupe:
        return entries
    if watermark is not None:
        return entries.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(list(RECORD_ID))
    return entries.dropDuplicates(list(RECORD_ID))


def render_messages(
    errors: DataFrame,
    ts: str | None = "raised_at",
    trace: str = "trace",
    seq: str = "error_id",
    clock: int = 12,
    level: str = "ERROR",
) -> DataFrame:
    """Render timed errors as ``[<date>] ERROR <trace>`` messages.

    ``clock=12`` prints the producer's ambiguous 12-hour date text; ``clock=24``
    prints true hours. With ``ts=None`` every message is dated with the time
    of the query, as a live producer dates what it sends. Rows without a time
    or a trace are left out (see :func:`count_unrenderable`). The trace is
    copied unchanged.
    """
    if clock not in (12, 24):
        raise ValueError("clock must be 12 or 24")
    time = F.current_timestamp() if ts is None else F.col(ts)
    date_text = format_12h(time) if clock == 12 else format_24h(time)
    return errors.filter(time.isNotNull() & F.col(trace).isNotNull()).select(
        F.col(seq).cast("bigint").alias("seq"),
        F.concat(F.lit("["), date_text, F.lit(f"] {level} "), F.col(trace)).alias("message"),
    )


def count_unrenderable(errors: DataFrame, ts: str = "raised_at", trace: str = "trace") -> DataFrame:
    """One row: how many errors were skipped for a null time or trace."""
    return errors.agg(
        F.count_if(F.col(ts).isNull() | F.col(trace).isNull()).alias("skipped"),
        F.count(F.lit(1)).alias("rows"),
    )


def to_records(messages: DataFrame, key: str = "seq", value: str = "message") -> DataFrame:
    """Broker records ``(key, value)`` as text: the sequence number in decimal and the message."""
    return messages.filter(F.col(value).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")
    )


def split_messages(messages: DataFrame, on_malformed: str = "fail", keep: Sequence[str] = ()) -> DataFrame:
    """Split each message at its first ``]`` into ``date_key`` and ``body``.

    ``on_malformed="fail"`` (the default) fails the job on a null message or one
    without ``]``; ``"drop"`` leaves such rows out (see
    :func:`quarantine_malformed` to keep them aside). Columns in ``keep`` are
    carried along.
    """
    message = F.col("message")
    extra = [F.col(c) for c in keep]
    if on_malformed == "drop":
        good = messages.filter(message.isNotNull() & has_bracket(message))
        return good.select("seq", date_key_of(message).alias("date_key"), body_of(message).alias("body"), *extra)
    if on_malformed == "fail":
        checked = messages.filter(fail_on_malformed(message, F.col("seq")))
        return checked.select("seq", date_key_of(message).alias("date_key"), body_of(message).alias("body"), *extra)
    raise ValueError("on_malformed must be 'fail' or 'drop'")


def quarantine_malformed(messages: DataFrame) -> DataFrame:
    """Messages the splitter cannot use, with the reason: ``'null'`` or ``'no_bracket'``."""
    reason = malformed_reason(F.col("message"))
    return messages.select("seq", "message", reason.alias("reason")).filter(F.col("reason").isNotNull())


def fingerprint(split: DataFrame, algo: str = "java32", column: str = "body") -> DataFrame:
    """Attach ``fingerprint`` to split messages, forming the entry table.

    ``algo="java32"`` is the Java string hash (``INT``), ``"xxhash64"`` a 64-bit
    hash (``BIGINT``) for large dictionaries.
    """
    if algo == "java32":
        fp = java_string_hash(F.col(column))
    elif algo == "xxhash64":
        fp = xxhash64_fingerprint(F.col(column))
    else:
        raise ValueError("algo must be 'java32' or 'xxhash64'")
    return split.withColumn("fingerprint", fp)


def entries_of(messages: DataFrame, on_malformed: str = "drop", keep: Sequence[str] = ()) -> DataFrame:
    """``split_messages`` then ``fingerprint``: the entry table of a message table."""
    return fingerprint(split_messages(messages, on_malformed, keep))


def event_messages(events: DataFrame) -> DataFrame:
    """Render application events as error messages: one message per event.

    ``[<ts>] ERROR app.<event_type>.Failure: code <user_id % 7>`` followed by one
    ``at`` frame whose line number is ``10 + user_id % 7``.
    """
    code = (F.col("user_id") % 7).cast("string")
    line = (F.lit(10) + F.col("user_id") % 7).cast("string")
    ts = F.col("ts").cast("timestamp")
    message = F.concat(
        F.lit("["), format_12h(ts), F.lit("] ERROR app."), F.col("event_type"), F.lit(".Failure: code "), code,
        F.lit("\n\tat app.Handler.run(Handler.java:"), line, F.lit(")\n"),
    )
    return events.select(F.col("event_id").cast("bigint").alias("seq"), message.alias("message"))
