"""Runnable jobs over a folder of tables.

Each job takes a session and the folder holding the input tables
(``log_records``, ``log_files``, ``raised_errors``, ``kv_dump``, ``events``,
``documents``, one Parquet file or folder each) and returns a DataFrame.
Streaming jobs drain their input with an ``availableNow`` trigger into a new
folder under the session's shared state folder and return what they wrote.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold import session as sessions
from tracefold.operators import audits, detect, locations, messages, reduce, snapshot, trace_stats, windows
from tracefold.functions.text import date_key_of, malformed_reason
from tracefold.plans.store import ParquetStore
from tracefold.sources import broker, kv
from tracefold.streaming import live
from tracefold.streaming import reduce as stream_reduce
from tracefold.streaming import windows as stream_windows

logger = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}
FILES_PER_TRIGGER = 64  # record files in a micro-batch, so that a backlog drains in batches of known size
FINAL_AFTER = "1 hour"  # how far behind the newest record a window's end must be before its count is final


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; the session gets the settings the jobs rely on first."""
    _ready(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ready(spark: SparkSession) -> SparkSession:
    return sessions.prepare(spark)


def record_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The table of broker records as a stream."""
    _ready(spark)
    path = f"{tables_dir.rstrip('/')}/log_records.parquet"
    return broker.read_record_files(spark, broker.single_file_glob(path), files_per_trigger)


def _drained(spark: SparkSession, tables_dir: str, name: str, start: Callable[..., StreamingQuery]) -> str:
    """Run a record stream over all records there are; the folder it wrote to."""
    _ready(spark)
    folder = sessions.run_folder(spark, name)
    start(record_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return f"{folder}/out"


def _broker_entries(records: DataFrame, keep_text: bool = False, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    return messages.record_entries(records, keep=("date_key", "body") if keep_text else keep, dedupe=dedupe)


def _file_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_files")


def _file_entries(spark: SparkSession, tables_dir: str, dedupe: bool = True, keep_file: bool = False) -> DataFrame:
    """Entries of landed messages; ``dedupe`` drops identical repeated rows (same file and seq).

    Reductions and distinct-``seq`` counts do not need the deduplication,
    because copies are identical; only per-message outputs pay its shuffle.
    """
    rows = _file_messages(spark, tables_dir)
    if dedupe:
        rows = rows.dropDuplicates(["file_name", "seq"])
    keep = ["file_name"] if keep_file else []
    return messages.entries_of(rows.select("seq", "message", *keep), "drop", keep=keep)


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "kv_dump")


# -- the reduction ------------------------------------------------------------

def reduce_broker_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream broker records of the log topics into the Parquet store; the store as key-value rows."""
    _ready(spark)
    folder = sessions.run_folder(spark, "reduce-broker")
    store = ParquetStore(spark, f"{folder}/store")
    query = stream_reduce.reduce_records(
        record_stream(spark, tables_dir), store, f"{folder}/checkpoint", AVAILABLE_NOW,
        topics=messages.LOG_TOPICS, on_malformed="drop",
    )
    query.awaitTermination()
    return store.kv()


def reduce_broker_to_kv_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original job: broker records upserted as prefixed keys into a key-value store.

    The store here is a folder; pass a :class:`tracefold.sources.kv.RedisStore`
    to :func:`tracefold.streaming.live.reduce_records_to_kv` for a live one.
    """
    return fill_kv_store(record_stream(spark, tables_dir)).read()


def fill_kv_store(records: DataFrame, start: DataFrame | None = None) -> kv.FolderStore:
    """Reduce what a record stream holds into a new key-value store, which may ``start`` with some rows."""
    spark = _ready(records.sparkSession)
    folder = sessions.run_folder(spark, "reduce-kv")
    store = kv.FolderStore(spark, f"{folder}/kv")
    if start is not None:
        store.upsert(start)
    live.inspect_records(records, f"{folder}/inspected", f"{folder}/inspected-checkpoint", AVAILABLE_NOW).awaitTermination()
    live.reduce_records_to_kv(records, store, f"{folder}/checkpoint", AVAILABLE_NOW, on_malformed="drop").awaitTermination()
    return store


def backfill(spark: SparkSession, log_files: DataFrame, store: ParquetStore, batch_id: int = 0) -> ParquetStore:
    """Reduce all landed messages at once as one batch of ``store``."""
    rows = log_files.select("seq", "message")
    stream_reduce.reduce_batch(rows, batch_id, store, on_malformed="drop", preview_rows=0)
    return store


def backfill_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch reduction of all landed messages into the store; the store as key-value rows."""
    _ready(spark)
    store = ParquetStore(spark, sessions.run_folder(spark, "backfill") + "/store")
    backfill(spark, _file_messages(spark, tables_dir), store)
    return store.kv()


def reduce_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application events rendered as error messages and reduced to the store rows."""
    _ready(spark)
    entries = messages.entries_of(messages.event_messages(table(spark, tables_dir, "events")), "drop")
    return reduce.reduce_to_kv(entries)


def distinct_errors_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which distinct errors occurred, and when: reduce landed messages, then print the timeline."""
    _ready(spark)
    store = ParquetStore(spark, sessions.run_folder(spark, "timeline") + "/store")
    backfill(spark, _file_messages(spark, tables_dir), store)
    return snapshot.timeline_report(store.kv())


def export_store_to_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce landed messages, upsert the store into a key-value store, and list what it holds."""
    _ready(spark)
    folder = sessions.run_folder(spark, "export")
    store = backfill(spark, _file_messages(spark, tables_dir), ParquetStore(spark, f"{folder}/store"))
    target = kv.FolderStore(spark, f"{folder}/kv")
    target.upsert(store.kv())
    return target.read()


def write_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the rows of a snapshot into a key-value store; the store afterwards."""
    _ready(spark)
    store = kv.FolderStore(spark, sessions.run_folder(spark, "write-kv"))
    store.upsert(_snapshot(spark, tables_dir))
    return store.read()


# -- records and messages -----------------------------------------------------

def read_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode records of the log topics as a stream into ``(topic, partition, offset, message)``."""
    out = _drained(spark, tables_dir, "read-topics", stream_windows.record_messages)
    return stream_windows.message_table(spark, out).read()


def preview_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten raw records of a batch, values whole."""
    records = table(spark, tables_dir, "log_records")
    return stream_reduce.preview(records.select("key", "value", "topic", "partition", "offset"))


def to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record's value as message text with its position."""
    return messages.to_messages(table(spark, tables_dir, "log_records"))


def split_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message split into date text and body, malformed ones left out."""
    rows = _file_messages(spark, tables_dir).dropDuplicates(["file_name", "seq"])
    return messages.split_messages(rows.select("seq", "message"), on_malformed="drop")


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages the splitter cannot use, set aside in a table of their own."""
    rows = _file_messages(spark, tables_dir)
    bad = rows.filter(malformed_reason(F.col("message")).isNotNull()).dropDuplicates(["file_name", "seq"])
    folder = sessions.run_folder(spark, "quarantine")
    messages.quarantine_malformed(bad.select("seq", "message")).write.parquet(folder)
    return spark.read.parquet(folder)


def fingerprint_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message split and fingerprinted: the entry table."""
    return _file_entries(spark, tables_dir).select("seq", "date_key", "body", "fingerprint")


def fingerprint_xxhash64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message body with its 64-bit XXH64 fingerprint."""
    rows = _file_messages(spark, tables_dir).dropDuplicates(["file_name", "seq"]).select("seq", "message")
    split = messages.split_messages(rows, on_malformed="drop")
    return messages.fingerprint(split, algo="xxhash64").select("seq", "body", "fingerprint")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java-compatible fingerprint of every document text."""
    docs = table(spark, tables_dir, "documents")
    return messages.fingerprint(docs.select("doc_id", "text"), column="text").select("doc_id", "fingerprint")


def render_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured errors rendered as log messages with the producer's 12-hour date."""
    _ready(spark)
    return messages.render_messages(table(spark, tables_dir, "raised_errors"), clock=12)


def render_messages_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured errors rendered as log messages with a 24-hour date."""
    _ready(spark)
    return messages.render_messages(table(spark, tables_dir, "raised_errors"), clock=24)


def publish_raised_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that publishing captured errors sends: key = error id, value = rendered message.

    Hand the result to :func:`tracefold.sources.broker.publish` to send it.
    The log tells how many rows are skipped for a null time or trace.
    """
    errors = table(spark, tables_dir, "raised_errors")
    skipped = messages.count_unrenderable(errors).first()
    logger.info("%d of %d errors skipped for a null time or trace", skipped["skipped"], skipped["rows"])
    return messages.to_records(messages.render_messages(errors, clock=12))


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that publishing landed messages sends: key = seq, value = message."""
    return messages.to_records(_file_messages(spark, tables_dir))


# -- store tables -------------------------------------------------------------

def build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One body per fingerprint, the latest written winning, with its seq."""
    return reduce.build_dictionary(_file_entries(spark, tables_dir, dedupe=False))


def build_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fingerprint per date text, the latest written winning, with its seq."""
    return reduce.build_occurrences(_file_entries(spark, tables_dir, dedupe=False))


def to_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occurrence index and dictionary of landed messages as prefixed key-value rows."""
    entries = _file_entries(spark, tables_dir, dedupe=False)
    return reduce.to_kv(reduce.build_occurrences(entries), reduce.build_dictionary(entries))


def restore_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full messages rebuilt from the store: each occurrence joined to its body."""
    entries = _file_entries(spark, tables_dir, dedupe=False)
    return reduce.restore_messages(reduce.build_occurrences(entries), reduce.build_dictionary(entries))


def orphan_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary bodies that no occurrence points to any more."""
    entries = _file_entries(spark, tables_dir, dedupe=False)
    return audits.orphan_bodies(reduce.build_occurrences(entries), reduce.build_dictionary(entries))


def collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints shared by different bodies, with their body and message counts."""
    return audits.collision_audit(_file_entries(spark, tables_dir, dedupe=False, keep_file=True))


def overwrite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts shared by several messages, which the occurrence index undercounts."""
    return audits.overwrite_audit(_file_entries(spark, tables_dir, dedupe=False))


def reduction_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of the reduced store against bytes of the kept input messages."""
    return audits.reduction_ratio(_file_entries(spark, tables_dir, dedupe=False, keep_file=True))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose lines were already delivered under another file name."""
    return audits.resent_files(_file_messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, per topic and partition."""
    return audits.redelivery_report(table(spark, tables_dir, "log_records"))


# -- snapshot reports ---------------------------------------------------------

def dictionary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dictionary key of a snapshot as a printable two-line report."""
    return snapshot.dictionary_report(_snapshot(spark, tables_dir))


def timeline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occurrence index of a snapshot printed in time order."""
    _ready(spark)
    return snapshot.timeline_report(_snapshot(spark, tables_dir))


def import_kv_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key under the occurrence prefix of a key-value store that holds a snapshot, read back from the store."""
    store = kv.FolderStore(spark, sessions.run_folder(spark, "import-kv"))
    store.upsert(_snapshot(spark, tables_dir), expired=True)
    return store.read("log")


def select_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occurrence collection of a snapshot, chosen by name ignoring case."""
    return snapshot.select_collection(_snapshot(spark, tables_dir), "LOG")


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence key of a snapshot with its time read leniently on a 12-hour clock."""
    _ready(spark)
    return snapshot.parse_times(_snapshot(spark, tables_dir))


def parse_times_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence key of a snapshot with its time read strictly on a 24-hour clock."""
    _ready(spark)
    return snapshot.parse_times(_snapshot(spark, tables_dir), clock=24)


def drop_unparsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence keys of a snapshot whose time parsed, with that time."""
    _ready(spark)
    return snapshot.drop_unparsed(snapshot.parse_times(_snapshot(spark, tables_dir)))


def lookup_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed occurrence key with the fingerprint stored under its canonical key."""
    _ready(spark)
    kv_rows = _snapshot(spark, tables_dir)
    return snapshot.lookup_fingerprints(snapshot.parsed_occurrence_keys(kv_rows), kv_rows)


def sort_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up occurrences of a snapshot in time order."""
    _ready(spark)
    kv_rows = _snapshot(spark, tables_dir)
    return snapshot.sort_timeline(snapshot.lookup_fingerprints(snapshot.parsed_occurrence_keys(kv_rows), kv_rows))


def timeline_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed occurrence keys whose canonical key holds no fingerprint."""
    _ready(spark)
    return snapshot.timeline_misses(_snapshot(spark, tables_dir))


def key_space_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys and null values per collection of a snapshot."""
    return snapshot.key_space_summary(_snapshot(spark, tables_dir))


def dangling_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence keys of a snapshot whose fingerprint has no dictionary key."""
    return snapshot.dangling_occurrences(_snapshot(spark, tables_dir))


def dictionary_hash_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary keys of a snapshot whose body does not hash to the fingerprint in the key."""
    return snapshot.dictionary_hash_check(_snapshot(spark, tables_dir))


# -- trace statistics ---------------------------------------------------------

def fingerprint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per trace, counted from the entries, not the lossy index."""
    return trace_stats.fingerprint_counts(_file_entries(spark, tables_dir, dedupe=False))


def fingerprint_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last message of each trace in arrival order, with their date texts."""
    return trace_stats.first_last_seen(_file_entries(spark, tables_dir, dedupe=False))


def top_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent traces with their counts and latest bodies."""
    return trace_stats.top_traces(_file_entries(spark, tables_dir, dedupe=False))


def exception_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per exception class named on the first line of the trace."""
    return trace_stats.exception_class_counts(_file_entries(spark, tables_dir, dedupe=False))


def code_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many errors pass through each method of the stack traces, and how many start there."""
    return locations.code_locations(_file_entries(spark, tables_dir, dedupe=False).dropDuplicates(["seq"]))


def trace_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles and the maximum of stored body sizes in bytes."""
    return trace_stats.trace_size_quantiles(_file_entries(spark, tables_dir, dedupe=False, keep_file=True))


def near_duplicate_trace_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces clustered by signature: line numbers, line endings and messages removed."""
    return detect.near_duplicate_groups(_file_entries(spark, tables_dir, dedupe=False))


def hourly_fingerprint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker entries per trace per hour of record time."""
    _ready(spark)
    return trace_stats.hourly_counts(_broker_entries(table(spark, tables_dir, "log_records")))


def approx_top_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy traces and estimated counts from mergeable per-task summaries, in one pass."""
    _ready(spark)
    return detect.approx_top_traces(_broker_entries(table(spark, tables_dir, "log_records")))


def _dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-topic records cut to their date text and its reading, one per distinct record.

    The date is read before redelivered copies are removed, so the shuffle
    carries no trace text and later filters see the reading as a column.
    """
    records = table(spark, tables_dir, "log_records").filter(F.col("topic").isin(list(messages.LOG_TOPICS)))
    message = F.col("value").cast("string")
    date_key = date_key_of(message)
    dated = records.filter(message.isNotNull() & (F.instr(message, "]") > 0)).select(
        "topic", "partition", "offset", date_key.alias("date_key"),
        detect.message_time(date_key).alias("message_time"), F.col("timestamp").alias("ts"),
    )
    return dated.dropDuplicates(list(messages.RECORD_ID))


def event_time_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged error at the time it happened; its arrival tells morning from afternoon."""
    entries = _broker_entries(table(spark, tables_dir, "log_records"), keep=("date_key",), dedupe=False)
    # Dates are read before the shuffle, since sorting runs what follows it twice.
    timed = entries.select(detect.event_time(F.col("date_key"), F.col("ts")).alias("event_time"), "fingerprint", *messages.RECORD_ID)
    return timed.dropDuplicates(list(messages.RECORD_ID)).where("event_time IS NOT NULL").orderBy("event_time")


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records that arrived an hour or more after the time written in their message."""
    return detect.late_messages(_dated_records(spark, tables_dir))


def delay_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition, quantiles and maximum of arrival delay after the message's own time."""
    return detect.delay_by_partition(_dated_records(spark, tables_dir))


def new_variants_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces first seen per day of record time, split into new errors and new variants of known ones."""
    # first times and latest bodies do not change with redelivered copies
    entries = _broker_entries(table(spark, tables_dir, "log_records"), keep_text=True, dedupe=False)
    return detect.new_variants_per_day(entries)


def error_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute buckets where a trace occurs far above its usual rate of the past day."""
    _ready(spark)
    return detect.error_spikes(_broker_entries(table(spark, tables_dir, "log_records")))


# -- streaming statistics -----------------------------------------------------

def _streamed_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions.prepare_narrow_rows(spark)
    return stream_windows.counted_windows(spark, _drained(spark, tables_dir, "record-counts", stream_windows.record_counts))


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per fingerprint in sliding 30 s windows every 10 s, from the record stream."""
    return _streamed_window_counts(spark, tables_dir)


def window_distinct_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and distinct traces per sliding window, from the record stream."""
    return windows.window_distinct_fingerprints(_streamed_window_counts(spark, tables_dir))


def approx_distinct_fingerprints_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct traces per sliding window estimated from one HLL sketch per window."""
    sessions.prepare_narrow_rows(spark)
    out = _drained(spark, tables_dir, "window-sketches", stream_windows.record_sketches)
    return windows.estimate_window_sketches(stream_windows.sketch_table(spark, out).read())


def window_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window counts emitted in append mode: final counts of windows the watermark has closed."""
    out = _drained(spark, tables_dir, "window-append", functools.partial(stream_windows.record_window_counts, watermark=FINAL_AFTER))
    return spark.read.schema("window_start timestamp, window_end timestamp, fingerprint int, count bigint").parquet(out)


def new_fingerprints_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces first seen per day; the stream keeps the known traces and their first times."""
    sessions.prepare_narrow_rows(spark)
    out = _drained(spark, tables_dir, "new-traces", stream_windows.record_first_times)
    return trace_stats.new_fingerprints_per_day(stream_windows.first_time_table(spark, out).read())


# -- store sizing ---------------------------------------------------------------

def store_growth_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of record time: new dictionary entries, new occurrence keys and the bytes they add."""
    _ready(spark)
    # first appearances and per-key sizes do not change with redelivered copies
    entries = _broker_entries(table(spark, tables_dir, "log_records"), keep_text=True, dedupe=False)
    return trace_stats.store_growth_per_day(entries)


def trace_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace: first and last record time, the hours it was active in, and its entries."""
    _ready(spark)
    return trace_stats.trace_lifetimes(_broker_entries(table(spark, tables_dir, "log_records")))


def occurrence_loss_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time: entries against the occurrence keys they leave, the index's undercount."""
    _ready(spark)
    entries = _broker_entries(table(spark, tables_dir, "log_records"), keep=("date_key",))
    return trace_stats.occurrence_loss_by_hour(entries)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landed messages per file and reason, to find the producers that write them."""
    return audits.quarantine_summary(_file_messages(spark, tables_dir))
