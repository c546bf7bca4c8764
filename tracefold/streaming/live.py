"""The endless reduction into a live key-value store.

Every key must keep the value of its latest message, in whichever batch that
came. Spark's streaming state holds the latest value and position of each key
that the stream has brought, in RocksDB on disk. A batch that brings older
messages changes nothing there, and what is sent to the store is always the
latest, so batches may be late, repeated or interrupted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.operators.messages import LOG_TOPICS, broker_seq, entries_of, quarantine_malformed
from tracefold.operators.reduce import reduce_to_kv
from tracefold.streaming.reduce import BROKER_PREVIEW_COLUMNS, PREVIEW_ROWS
from tracefold.streaming.windows import EVERY_10_SECONDS, ROCKSDB, STATE_STORE


def _messages(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.where(F.col("topic").isin(list(topics))).select(broker_seq().alias("seq"), F.col("value").cast("string").alias("message"))


def reduce_records_to_kv(records: DataFrame, store, checkpoint: str, trigger: dict | None = None, topics: Sequence[str] = LOG_TOPICS,
                         on_malformed: str = "fail") -> StreamingQuery:
    """Start the reduction of a record stream into ``store``, a store of :mod:`tracefold.sources.kv`.

    Keys that no message brings stay as they are. Malformed messages fail the
    query unless they are dropped; :func:`inspect_records` keeps them.
    """
    records.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    latest = reduce_to_kv(entries_of(_messages(records, topics), on_malformed))
    writer = latest.writeStream.outputMode("update").foreachBatch(lambda batch, _: store.upsert(batch))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_10_SECONDS)).start()


def inspect_records(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, topics: Sequence[str] = LOG_TOPICS,
                    preview_rows: int = PREVIEW_ROWS) -> StreamingQuery:
    """Keep up to ``preview_rows`` raw records of every batch, and all malformed messages with the reason."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        raw = batch.where(F.col("topic").isin(list(topics))).select(BROKER_PREVIEW_COLUMNS).limit(preview_rows)
        raw.write.mode("overwrite").parquet(f"{target}/preview/batch_id={batch_id}")
        quarantine_malformed(_messages(batch, topics)).write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_10_SECONDS)).start()
