"""The reduction as a Structured Streaming query.

Messages ``(seq, message)`` arrive as a stream (broker records or landed
files); every micro-batch is split, fingerprinted and written into the
batch-numbered partitions of the store (see :class:`tracefold.plans.store.ParquetStore`).
The query has no watermark: the job never reads the date, so any message is
accepted however old. Its state is the store itself, not Spark's state store;
progress lives in the checkpoint, so a restart reads only what was not
committed yet and a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.plans.store import ParquetStore

PREVIEW_ROWS = 10


def reduce_batch(
    batch: DataFrame,
    batch_id: int,
    store: ParquetStore,
    on_malformed: str = "drop",
    preview_rows: int = PREVIEW_ROWS,
    raw: DataFrame | None = None,
    algo: str = "java32",
) -> bool:
    """Reduce one batch of ``(seq, message)`` rows into the store in a single pass.

    The occurrences, the dictionary and the quarantine come from one scan of
    the batch, so neither a micro-batch nor a backfill over a whole table is
    cached. The preview reads only the first rows. Returns False for a batch
    that was already committed.
    """
    preview = (raw if raw is not None else batch).limit(preview_rows) if preview_rows else None
    return store.write_messages(batch, batch_id, on_malformed, preview=preview, algo=algo)


def reduce_stream(
    messages: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    trigger: dict | None = None,
    on_malformed: str = "drop",
    preview_rows: int = PREVIEW_ROWS,
    raw_columns: list[str] | None = None,
    query_name: str | None = None,
    algo: str = "java32",
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the reduction of a message stream into ``store``.

    ``messages`` needs ``seq`` and ``message``; ``raw_columns``, when given,
    are the record columns kept for the per-batch preview. ``trigger`` is a
    ``DataStreamWriter.trigger`` keyword set, by default a 10 second
    processing-time trigger; ``{"availableNow": True}`` drains what is there
    and stops, for backfills and tests. ``algo="xxhash64"`` stores 64-bit
    fingerprints instead of the Java-compatible 32-bit ones.
    ``compact_every=n`` folds the store after every ``n``-th committed batch
    (360 with a 10 s trigger is hourly). A fold reads the batches since the
    last one; now and then it also merges older folds.
    """
    store.claim(checkpoint)
    preview_cols = raw_columns or []
    selected = messages.select("seq", "message", *[F.col(c) for c in preview_cols if c not in ("seq", "message")])

    def run(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*preview_cols) if preview_cols else None
        written = reduce_batch(batch.select("seq", "message"), batch_id, store, on_malformed, preview_rows, raw, algo)
        if written and compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    writer = selected.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


BROKER_PREVIEW_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def reduce_records(
    records: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    trigger: dict | None = None,
    topics=("logs", "logs-retry"),
    on_malformed: str = "fail",
    preview_rows: int = PREVIEW_ROWS,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the reduction of a broker record stream (Kafka or record files) into ``store``.

    Records of the listed topics become messages ordered by
    ``(offset, topic, partition)``; each batch previews its first raw records.
    """
    picked = records.filter(F.col("topic").isin(list(topics)))
    messages = picked.select(
        F.struct("offset", "topic", "partition").alias("seq"), F.col("value").cast("string").alias("message"),
        *BROKER_PREVIEW_COLUMNS,
    )
    return reduce_stream(messages, store, checkpoint, trigger, on_malformed=on_malformed, preview_rows=preview_rows,
                         raw_columns=BROKER_PREVIEW_COLUMNS, compact_every=compact_every)


def preview_stream(
    records: DataFrame, rows: int = PREVIEW_ROWS, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Print up to ``rows`` raw records of every batch to the console, values whole."""
    writer = records.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def preview(records: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` records of a table for inspection."""
    return records.limit(rows)
