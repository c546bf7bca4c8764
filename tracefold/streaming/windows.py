"""Statistics of a record stream.

Records arrive in any order, some very late and some twice. So results are kept
in tables that every micro-batch adds to (:class:`tracefold.plans.folded.FoldedTable`):
counts are added up, of first times the earliest stays, sketches are merged.
Records that an earlier batch held are left out by their offsets. This needs no
watermark, so nothing is lost however records fall into batches, and what is
kept grows with the results, not with the records.

:func:`record_window_counts` instead emits each window's final count once, when
a watermark has passed it, and drops later records. Its state lies in RocksDB on
disk and is bounded by the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.operators.messages import LOG_TOPICS, decode_topics, record_entries
from tracefold.operators.windows import WINDOW_SLIDE, window_counts, window_fingerprint_sketches
from tracefold.plans.folded import FoldedTable

EVERY_10_SECONDS = {"processingTime": "10 seconds"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def add_stream(records: DataFrame, table: FoldedTable, reduce: Callable[[DataFrame], DataFrame], checkpoint: str, trigger: dict | None = None,
               topics: Sequence[str] = LOG_TOPICS) -> StreamingQuery:
    """Start a stream that adds ``reduce`` of every batch's new records, which may hold copies, to ``table``."""
    picked = records.where(F.col("topic").isin(list(topics)))
    writer = picked.writeStream.foreachBatch(lambda batch, batch_id: table.add_records(batch, batch_id, reduce) and None)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_10_SECONDS)).start()


def message_table(spark: SparkSession, root: str) -> FoldedTable:
    """Decoded messages, each record once."""
    return FoldedTable(spark, root, "topic string, partition int, offset bigint, message string")


def record_messages(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the messages of a record stream to :func:`message_table`."""
    return add_stream(records, message_table(records.sparkSession, target), decode_topics, checkpoint, trigger)


def count_table(spark: SparkSession, root: str) -> FoldedTable:
    """Entries per fingerprint in each stretch of ``WINDOW_SLIDE``, of which all sliding windows are made."""
    merge = lambda rows: rows.groupBy("slot", "fingerprint").agg(F.sum("n").alias("n"))
    return FoldedTable(spark, root, "slot timestamp, fingerprint int, n bigint", merge)


def record_counts(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the entries of a record stream to :func:`count_table`."""

    def count(batch: DataFrame) -> DataFrame:
        slot = F.window("ts", WINDOW_SLIDE).getField("start").alias("slot")
        return record_entries(batch).groupBy(slot, "fingerprint").agg(F.count("*").alias("n"))

    return add_stream(records, count_table(records.sparkSession, target), count, checkpoint, trigger)


def counted_windows(spark: SparkSession, target: str) -> DataFrame:
    """Entries per fingerprint and sliding window, over all batches of :func:`record_counts`."""
    return window_counts(count_table(spark, target).parts(), ts="slot", counted=F.sum("n"))


def sketch_table(spark: SparkSession, root: str) -> FoldedTable:
    """One sketch of the fingerprints per sliding window."""
    merge = lambda rows: rows.groupBy("window_start", "window_end").agg(F.hll_union_agg("sketch").alias("sketch"))
    return FoldedTable(spark, root, "window_start timestamp, window_end timestamp, sketch binary", merge)


def record_sketches(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the fingerprints of a record stream to :func:`sketch_table`."""
    # Copies of a record change neither sketches nor, below, first times.
    sketch = lambda batch: window_fingerprint_sketches(record_entries(batch, dedupe=False))
    return add_stream(records, sketch_table(records.sparkSession, target), sketch, checkpoint, trigger)


def first_time_table(spark: SparkSession, root: str) -> FoldedTable:
    """The fingerprints known so far, with the earliest record time of each."""
    merge = lambda rows: rows.groupBy("fingerprint").agg(F.min("first_ts").alias("first_ts"))
    return FoldedTable(spark, root, "fingerprint int, first_ts timestamp", merge)


def record_first_times(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the fingerprints of a record stream to :func:`first_time_table`."""
    first = lambda batch: record_entries(batch, dedupe=False).groupBy("fingerprint").agg(F.min("ts").alias("first_ts"))
    return add_stream(records, first_time_table(records.sparkSession, target), first, checkpoint, trigger)


def record_window_counts(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, watermark: str = "7 days"
) -> StreamingQuery:
    """Sliding 30 s / 10 s counts per fingerprint, each emitted once to a Parquet folder when it is final.

    Records more than ``watermark`` older than the newest one are dropped.
    """
    records.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    counted = window_counts(record_entries(records, watermark=watermark))
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", target)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_10_SECONDS)).start()
