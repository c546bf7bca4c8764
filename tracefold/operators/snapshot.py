"""Reports and checks over a key-value store snapshot ``kv(key, value)``.

A snapshot is what a cursor scan of the store lists: a key may be listed twice
(identical rows), a value is null when its key expired during the scan, and
other applications' keys share the key space.

The timeline parses each occurrence key back into a time, rebuilds the
canonical key from that time and looks the fingerprint up under it, exactly as
the report prints it. A non-canonical key therefore finds nothing (and prints
``null``) or finds another key's fingerprint; the lookup is a real left join
and never carries the row's own value through.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions.dates import format_12h, format_24h, parse_lenient_12h, parse_strict_24h
from tracefold.functions.fingerprint import java_string_hash
from tracefold.functions.keys import (
    COLLECTION_PREFIXES,
    DICTIONARY_PREFIX,
    OCCURRENCE_DATE_PREFIX,
    OCCURRENCE_PREFIX,
    collection_of,
    key_date_text,
)


def distinct_keys(kv: DataFrame) -> DataFrame:
    """One row per key. A key listed twice is an identical copy, so a plain distinct is exact."""
    return kv.select("key", "value").distinct()


def select_collection(kv: DataFrame, name: str) -> DataFrame:
    """Rows of one collection, chosen by name ignoring case; an unknown name selects nothing."""
    prefix = COLLECTION_PREFIXES.get(name.lower())
    if prefix is None:
        return kv.select("key", "value").limit(0)
    return kv.select("key", "value").filter(F.col("key").startswith(prefix))


def parse_times(kv: DataFrame, clock: int = 12) -> DataFrame:
    """``(key, ts)`` for every occurrence-collection row, ``ts`` null when the key does not parse.

    ``clock=12`` reads leniently like the original report; ``clock=24`` accepts
    only exact ``yyyy-MM-dd HH:mm:ss,SSS`` texts with true hours.
    """
    text = key_date_text(F.col("key"))
    ts = parse_lenient_12h(text) if clock == 12 else parse_strict_24h(text)
    return select_collection(kv, "log").select("key", ts.alias("ts"))


def drop_unparsed(times: DataFrame) -> DataFrame:
    """Keep rows whose time parsed."""
    return times.filter(F.col("ts").isNotNull())


def _canonical(ts, clock: int):
    return format_12h(ts) if clock == 12 else format_24h(ts)


def lookup_fingerprints(times: DataFrame, kv: DataFrame, clock: int = 12) -> DataFrame:
    """Look up the value stored under the canonical key of each parsed time.

    ``(key, ts, date_text, fingerprint_text)``; ``fingerprint_text`` is null on a
    miss. ``clock=24`` rebuilds keys with true hours, for stores written so.
    The lookup side is pruned to keys under ``log:[`` before the join, which
    the Parquet scan evaluates as a pushed-down prefix filter.
    """
    looked = times.withColumn("date_text", _canonical(F.col("ts"), clock))
    stored = distinct_keys(kv.filter(F.col("key").startswith(OCCURRENCE_DATE_PREFIX))).select(
        F.col("key").alias("lookup_key"), F.col("value").alias("fingerprint_text")
    )
    joined = looked.join(
        stored, F.concat(F.lit(OCCURRENCE_DATE_PREFIX), looked["date_text"]) == stored["lookup_key"], "left"
    )
    return joined.select("key", "ts", "date_text", "fingerprint_text")


def parsed_occurrence_keys(kv: DataFrame, clock: int = 12) -> DataFrame:
    """Distinct occurrence keys with their parsed time, unparsed keys dropped."""
    return drop_unparsed(parse_times(distinct_keys(select_collection(kv, "log")), clock))


def sort_timeline(looked: DataFrame) -> DataFrame:
    """Order looked-up occurrences by time, equal times kept.

    Sorting comes after the lookup because a join does not keep order; Spark
    range-partitions the rows and sorts each range, so no task holds them all.
    """
    return looked.select("ts", "fingerprint_text").orderBy("ts")


def timeline_report(kv: DataFrame, clock: int = 12) -> DataFrame:
    """``(ts, line)`` ordered by time; ``line`` is ``[<date>] <fingerprint or null>``.

    ``clock=24`` reads and rebuilds keys with true hours instead of the
    producer's 12-hour clock.
    """
    looked = lookup_fingerprints(parsed_occurrence_keys(kv, clock), kv, clock)
    line = F.concat(
        F.lit("["), F.col("date_text"), F.lit("] "), F.coalesce(F.col("fingerprint_text"), F.lit("null"))
    )
    return looked.select("ts", line.alias("line")).orderBy("ts")


def timeline_misses(kv: DataFrame, clock: int = 12) -> DataFrame:
    """Parsed occurrence keys whose canonical key holds no fingerprint: the timeline's ``null`` rows."""
    looked = parsed_occurrence_keys(kv, clock).withColumn("date_text", _canonical(F.col("ts"), clock))
    present = distinct_keys(
        kv.filter(F.col("key").startswith(OCCURRENCE_DATE_PREFIX) & F.col("value").isNotNull())
    ).select(F.col("key").alias("lookup_key"))
    missing = looked.join(
        present, F.concat(F.lit(OCCURRENCE_DATE_PREFIX), looked["date_text"]) == present["lookup_key"], "left_anti"
    )
    return missing.select("key", "date_text")


def dictionary_report(kv: DataFrame) -> DataFrame:
    """``(key, report)`` for each dictionary-collection key: ``key: <key> \\nvalue:<body>``."""
    picked = distinct_keys(select_collection(kv, "hashes"))
    report = F.concat(
        F.lit("key: "), F.col("key"), F.lit(" \nvalue:"), F.coalesce(F.col("value"), F.lit("null"))
    )
    return picked.select("key", report.alias("report"))


def key_space_summary(kv: DataFrame) -> DataFrame:
    """Distinct keys and null values per collection (``log``, ``hashes`` or ``other``).

    Listed-twice keys are removed over ``(key, value is null)``, so no body
    crosses the shuffle; the per-collection counts aggregate map-side.
    """
    keys = kv.select("key", F.col("value").isNull().alias("is_null")).distinct()
    return keys.groupBy(collection_of(F.col("key")).alias("collection")).agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("is_null")).alias("null_values")
    )


def dangling_occurrences(kv: DataFrame) -> DataFrame:
    """Occurrence rows whose fingerprint has no dictionary key.

    Many occurrences may point to one hot fingerprint. The anti join is on the
    fingerprint cut from the dictionary keys, not on the keys that made them
    distinct, so both sides are shuffled and adaptive execution can split the
    hot partition.
    """
    occ = distinct_keys(kv.filter(F.col("key").startswith(OCCURRENCE_PREFIX) & F.col("value").isNotNull()))
    dic = kv.filter(F.col("key").startswith(DICTIONARY_PREFIX)).select(F.col("key").alias("dict_key")).distinct()
    known = F.substr(dic["dict_key"], F.lit(len(DICTIONARY_PREFIX) + 1))
    return occ.join(dic, occ["value"] == known, "left_anti")


def expired_keys(kv: DataFrame, keep_from: datetime) -> DataFrame:
    """``key`` of each occurrence before ``keep_from``, and of each body that only such occurrences used.

    Occurrences whose date does not parse stay, and so do bodies that none used.
    """
    rows = distinct_keys(kv.filter(F.col("key").startswith(OCCURRENCE_PREFIX)))
    old = F.coalesce(parse_lenient_12h(key_date_text(F.col("key"))) < F.lit(keep_from), F.lit(False))
    rows = rows.withColumn("old", old)
    unused = rows.groupBy("value").agg(F.bool_and("old").alias("all_old")).where("all_old AND value IS NOT NULL")
    bodies = unused.select(F.concat(F.lit(DICTIONARY_PREFIX), "value").alias("key"))
    return rows.where("old").select("key").unionByName(bodies)


def dictionary_hash_check(kv: DataFrame) -> DataFrame:
    """Dictionary entries whose body does not hash to the fingerprint in their key.

    Bodies are hashed where they are read; listed-twice keys are removed
    afterwards over the narrow ``(key, expected, actual)`` rows.
    """
    dic = kv.filter(F.col("key").startswith(DICTIONARY_PREFIX) & F.col("value").isNotNull())
    checked = dic.select(
        "key",
        F.substr(F.col("key"), F.lit(len(DICTIONARY_PREFIX) + 1)).alias("expected"),
        java_string_hash(F.col("value")).cast("string").alias("actual"),
    )
    return checked.filter(F.col("expected") != F.col("actual")).distinct()


def import_prefix(kv: DataFrame, prefix: str) -> DataFrame:
    """Every distinct key under a plain-text prefix, with its value."""
    return distinct_keys(kv.filter(F.col("key").startswith(prefix)))
