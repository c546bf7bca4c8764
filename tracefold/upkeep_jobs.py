"""Runnable jobs that fill, move, print and trim whole stores.

Like the jobs of :mod:`tracefold.jobs`, each takes a session and the folder of
the input tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold import jobs
from tracefold import session as sessions
from tracefold.functions.keys import DICTIONARY_PREFIX
from tracefold.landed_jobs import ranked
from tracefold.operators import archive, delta, messages, snapshot, triage
from tracefold.plans.store import ParquetStore
from tracefold.sources import kv
from tracefold.streaming import alerts, daily, rolling
from tracefold.streaming.reduce import reduce_records

logger = logging.getLogger(__name__)

FOLD_EVERY = 10  # batches
LANDING_TURNS = 4
KEEP_FROM = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def continuous_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the record stream as the service does, folding as it goes; the store once all records are read."""
    folder = sessions.run_folder(spark, "continuous")
    store = ParquetStore(spark, f"{folder}/store")
    records = jobs.record_stream(spark, tables_dir)
    query = reduce_records(records, store, f"{folder}/checkpoint", jobs.AVAILABLE_NOW, messages.LOG_TOPICS, "drop", compact_every=FOLD_EVERY)
    query.awaitTermination()
    return store.kv()


def continuous_kv_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the record stream into a live key-value store that already holds a snapshot's keys; the store afterwards."""
    held = jobs.table(spark, tables_dir, "kv_dump")
    return jobs.fill_kv_store(jobs.record_stream(spark, tables_dir), start=held).read()


def print_live_store(store, collection: str | None = None) -> DataFrame:
    """``(collection, key, ts, line)`` of the printed keys of a live store, occurrences in time order.

    ``store`` is one of :mod:`tracefold.sources.kv`. ``collection`` names the
    only one to print, ignoring case; the keys of the other are not read.
    """
    wanted = {"hashes", "log"} if collection is None else {collection.lower()}
    printed = []
    if "hashes" in wanted:
        dictionary = snapshot.dictionary_report(store.read("hashes"))
        printed.append(dictionary.select(F.lit("hashes").alias("collection"), "key", F.lit(None).cast("timestamp").alias("ts"), F.col("report").alias("line")))
    if "log" in wanted:
        keys = store.read("log")
        looked = snapshot.lookup_fingerprints(snapshot.parsed_occurrence_keys(keys), keys)
        line = F.concat(F.lit("["), "date_text", F.lit("] "), F.coalesce("fingerprint_text", F.lit("null")))
        printed.append(looked.select(F.lit("log").alias("collection"), "key", "ts", line.alias("line")))
    if not printed:
        raise ValueError(f"no collection {collection!r}; there are hashes and log")
    return functools.reduce(DataFrame.unionByName, printed).orderBy("ts")


def report_live_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a key-value store from the record stream, then print both of its collections."""
    return print_live_store(jobs.fill_kv_store(jobs.record_stream(spark, tables_dir)))


def seed_store_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a key-value snapshot into the table store and reduce landed messages on top of it."""
    store = ParquetStore(spark, sessions.run_folder(spark, "seed") + "/store")
    listed = jobs.table(spark, tables_dir, "kv_dump")
    skipped = store.load_snapshot(listed)
    logger.info("%d snapshot keys skipped", skipped)
    jobs.backfill(spark, jobs.table(spark, tables_dir, "log_files"), store)
    return store.kv()


def expire_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete old occurrences, and bodies that only they used, from a key-value store; what stays."""
    listed = jobs.table(spark, tables_dir, "kv_dump")
    store = kv.FolderStore(spark, sessions.run_folder(spark, "expire"))
    store.upsert(listed, expired=True)
    store.delete(snapshot.expired_keys(listed, KEEP_FROM))
    return store.read()


def lossless_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive landed messages without losing any, check that all can be restored, and return the dictionary."""
    folder = sessions.run_folder(spark, "archive")
    rows = jobs.table(spark, tables_dir, "relay_files").select("seq", "message").distinct()
    messages.quarantine_malformed(rows).write.parquet(f"{folder}/quarantine")
    entries = messages.entries_of(rows, "drop")
    archive.number_bodies(entries).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.parquet(f"{folder}/dictionary")
    archive.occurrences(entries, dictionary).write.parquet(f"{folder}/occurrences")
    restored = archive.restore(spark.read.parquet(f"{folder}/occurrences"), dictionary)
    usable = messages.split_messages(rows, "drop").select("seq", F.concat("date_key", F.lit("]"), "body").alias("message"))
    lost = usable.exceptAll(restored).count() + restored.exceptAll(usable).count()
    if lost:
        raise RuntimeError(f"{lost} messages differ between the input and the archive in {folder}")
    return dictionary


def _topic(folder: str) -> Callable[[DataFrame], None]:
    """Publishes to a folder, as :func:`tracefold.sources.broker.publish` does to a topic."""
    return lambda records: records.write.mode("append").parquet(folder)


def _land_in_turns(log_files: DataFrame, landing: str, start: Callable[..., StreamingQuery]) -> None:
    """Let files land in a few turns, and run a stream over what is new after each."""
    spark, lines = log_files.sparkSession, ranked(log_files)
    files = (lines.agg(F.max("batch_id")).first()[0] or 0) + 1
    turn = F.floor(F.col("batch_id") * LANDING_TURNS / files)
    for number in range(LANDING_TURNS):
        lines.where(turn == number).select("seq", "message", "file_name", "file_modified").write.mode("append").parquet(landing)
        stream = spark.readStream.schema("seq bigint, message string, file_name string, file_modified timestamp").parquet(landing)
        start(stream, trigger=jobs.AVAILABLE_NOW).awaitTermination()


def alert_new_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each error that a snapshot does not know, from files that land in a few turns."""
    folder = sessions.run_folder(spark, "alerts")
    held = F.col("key").startswith(DICTIONARY_PREFIX)
    known = jobs.table(spark, tables_dir, "kv_dump").where(held).select(F.substr("key", F.lit(len(DICTIONARY_PREFIX) + 1)).alias("key"))
    start = functools.partial(alerts.alert_new_errors, known=known, target=f"{folder}/alerts", checkpoint=f"{folder}/checkpoint", send=_topic(f"{folder}/topic"))
    _land_in_turns(jobs.table(spark, tables_dir, "log_files"), f"{folder}/landing", start)
    return spark.read.schema("key string, value string").parquet(f"{folder}/topic")


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the repeats of each error into incidents, notify once for each, and list them all."""
    folder = sessions.run_folder(spark, "incidents")
    records = jobs.record_stream(spark, tables_dir)
    alerts.record_incidents(records, folder, f"{folder}/checkpoint", _topic(f"{folder}/topic"), jobs.AVAILABLE_NOW).awaitTermination()
    found = alerts.incident_table(spark, folder).read()
    return found.select("fingerprint", F.col("begin.ts").alias("started"), "ended", "entries", "message")


def rolling_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the record stream into a store of the last seven days; its keys once all records are read."""
    folder = sessions.run_folder(spark, "rolling")
    store = rolling.rolling_store(spark, f"{folder}/store")
    rolling.reduce_recent(jobs.record_stream(spark, tables_dir), store, f"{folder}/checkpoint", jobs.AVAILABLE_NOW).awaitTermination()
    return store.read().select("key", "value")


def triage_raised_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each captured error: how often the logs held it before it was raised, and when first and last."""
    errors = jobs.table(spark, tables_dir, "raised_errors").where("raised_at IS NOT NULL AND trace IS NOT NULL").dropDuplicates(["error_id"])
    return triage.known_before(errors, messages.record_entries(jobs.table(spark, tables_dir, "log_records"), keep=("body",)))


def delta_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the distinct trace bodies of relayed messages as edits of one another, and read them back."""
    folder = sessions.run_folder(spark, "delta")
    bodies = messages.split_messages(jobs.table(spark, tables_dir, "relay_files").select("seq", "message"), "drop").select("body")
    delta.shrink(bodies).write.parquet(f"{folder}/dictionary")
    delta.restore(spark.read.parquet(f"{folder}/dictionary")).write.parquet(f"{folder}/restored")
    restored = spark.read.parquet(f"{folder}/restored").withColumn("body_bytes", F.octet_length("body").cast("bigint"))
    wrong = F.count_if(F.sha2(F.col("body").cast("binary"), 256) != F.col("id"))
    lost, whole, stored = restored.agg(wrong, F.sum("body_bytes"), F.sum("stored_bytes")).first()
    if lost or restored.count() != bodies.distinct().count():
        raise RuntimeError(f"bodies in {folder} are not restored exactly")
    logger.info("%d of %d bytes saved", (whole or 0) - (stored or 0), whole or 0)
    return restored.select("body", "body_bytes", "stored_bytes")


def last_day_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce landed messages into a store, then print the timeline of its last day only."""
    store = jobs.backfill(spark, jobs.table(spark, tables_dir, "log_files"), ParquetStore(spark, sessions.run_folder(spark, "last-day") + "/store"))
    store.compact()
    return store.timeline(store.last_day() or dt.date.today())


def daily_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a page of error statistics for each day while files land in a few turns; the numbers on all pages."""
    folder = sessions.run_folder(spark, "daily")
    _land_in_turns(jobs.table(spark, tables_dir, "log_files"), f"{folder}/landing", functools.partial(daily.report_days, target=folder, checkpoint=f"{folder}/checkpoint"))
    return daily.daily_errors(daily.message_table(spark, folder).read())


def expire_table_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove old occurrences, and bodies that only they used, from a table store that was seeded with a snapshot."""
    store = ParquetStore(spark, sessions.run_folder(spark, "expire-tables") + "/store")
    store.load_snapshot(jobs.table(spark, tables_dir, "kv_dump"))
    store.expire(KEEP_FROM.date())
    return store.kv()
