"""Messages rendered from the events table, in four variants with known store sizes at sf0.01.

plain renders every event; coarse truncates the time to the minute, so date texts repeat;
colliding appends "Aa" or "BB" (equal Java hashes), so bodies collide; dirty breaks every
fiftieth message three ways: no "]", a junk date, or a 24-hour date.
"""

import os

import pytest
from pyspark.sql import functions as F

from tracefold.functions.dates import format_12h, format_24h
from tracefold.operators import messages, reduce, snapshot

EXPECTED = {
    # variant: (entries, dictionary, occurrences, timeline, null lookups)
    "plain": (10_000, 35, 10_000, 10_000, 0),
    "coarse": (10_000, 35, 8_068, 8_068, 0),
    "colliding": (10_000, 35, 10_000, 10_000, 0),
    "dirty": (9_800, 35, 9_601, 9_600, 99),
}


def _variant(events, name):
    ts = F.col("ts").cast("timestamp")
    if name == "coarse":
        ts = F.date_trunc("minute", ts)
    body = F.concat(
        F.lit(" ERROR app."), F.col("event_type"), F.lit(".Failure: code "), (F.col("user_id") % 7).cast("string"),
        F.lit("\n\tat app.Handler.run(Handler.java:"), (F.lit(10) + F.col("user_id") % 7).cast("string"), F.lit(")\n"),
    )
    if name == "colliding":
        body = F.concat(body, F.when(F.col("event_id") % 2 == 0, F.lit("Aa")).otherwise(F.lit("BB")))
    date = format_12h(ts)
    message = F.concat(F.lit("["), date, F.lit("]"), body)
    if name == "dirty":
        k = F.col("event_id") % 50
        message = (
            F.when(k == 0, F.concat(F.lit("["), date, body))
            .when(k == 1, F.concat(F.lit("[junk]"), body))
            .when(k == 2, F.concat(F.lit("["), format_24h(ts), F.lit("]"), body))
            .otherwise(message)
        )
    return events.select(F.col("event_id").alias("seq"), message.alias("message"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_event_variant_sizes(spark, sf001, name):
    events = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    entries = messages.entries_of(_variant(events, name), "drop")
    kv = reduce.reduce_to_kv(entries)
    timeline = snapshot.timeline_report(kv)
    got = (
        entries.count(),
        reduce.build_dictionary(entries).count(),
        reduce.build_occurrences(entries).count(),
        timeline.count(),
        timeline.filter(F.col("line").endswith("] null")).count(),
    )
    assert got == EXPECTED[name]


def test_plain_first_message(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    first = messages.entries_of(messages.event_messages(events), "drop").filter(F.col("seq") == 0).first()
    assert first["date_key"] == "[2024-01-01 12:00:07,179"
    assert first["fingerprint"] == 632440540


def test_colliding_bodies_overwrite(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    entries = messages.entries_of(_variant(events, "colliding"), "drop")
    from tracefold.operators import audits

    collisions = audits.collision_audit(entries, message_id=("seq",)).collect()
    assert len(collisions) == 35 and all(r["bodies"] == 2 for r in collisions)
