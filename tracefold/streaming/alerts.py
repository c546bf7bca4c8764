"""Notifications: one for each new error, or one for each incident."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.operators import incidents
from tracefold.operators.messages import LOG_TOPICS, entries_of, record_entries
from tracefold.plans.folded import FoldedTable
from tracefold.streaming.outbox import Outbox
from tracefold.streaming.windows import EVERY_10_SECONDS

Send = Callable[[DataFrame], None]


def alert_new_errors(lines: DataFrame, known: DataFrame, target: str, checkpoint: str, send: Send, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that sends one record for each fingerprint seen for the first time.

    ``lines`` are landed lines with ``seq``, ``message``, ``file_name`` and
    ``file_modified``; ``known`` has the known fingerprints as text, ``key``. A
    record's key is the fingerprint, its value the message that brought it: the
    first by file, then by ``seq``. ``target`` remembers what was alerted, so
    neither a restart nor a file sent again repeats an alert. ``send`` publishes
    records, for instance with :func:`tracefold.sources.broker.publish`.
    """
    spark = lines.sparkSession
    alerted, outbox = FoldedTable(spark, f"{target}/alerted", "key string"), Outbox(spark, f"{target}/outbox", send)

    def run(batch: DataFrame, batch_id: int) -> None:
        version = alerted.version()
        if batch_id > version:
            entries = entries_of(batch, "drop", keep=("file_name", "file_modified"))
            order = F.struct("file_modified", "file_name", "seq")
            first = entries.groupBy(F.col("fingerprint").cast("string").alias("key")).agg(F.min_by(F.concat("date_key", F.lit("]"), "body"), order).alias("value"))
            new = first.join(known, "key", "left_anti").join(alerted.read(), "key", "left_anti")
            alerted.add(outbox.put(new, batch_id).select("key"), batch_id, version)
        outbox.flush(batch_id)

    outbox.flush(alerted.version())
    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_10_SECONDS)).start()


def incident_table(spark: SparkSession, target: str) -> FoldedTable:
    """All incidents so far (:data:`tracefold.operators.incidents.SCHEMA`)."""
    return FoldedTable(spark, f"{target}/incidents", incidents.SCHEMA, incidents.joined)


def record_incidents(records: DataFrame, target: str, checkpoint: str, send: Send, trigger: dict | None = None,
                     topics: Sequence[str] = LOG_TOPICS) -> StreamingQuery:
    """Start a stream that joins the entries of a record stream into incidents and sends one record for each.

    A record's key is the fingerprint, its value the first message. It is sent
    with the batch that brings the incident. Later batches can extend an
    incident or join two, which sends nothing.
    """
    spark = records.sparkSession
    table, outbox = incident_table(spark, target), Outbox(spark, f"{target}/outbox", send)

    def run(batch: DataFrame, batch_id: int) -> None:
        def reduce(new: DataFrame) -> DataFrame:
            return incidents.incidents(record_entries(new, topics, keep=("date_key", "body"), dedupe=False))

        def notify(found: DataFrame) -> None:
            started = incidents.apart(found, table.read("fingerprint", "begin", "ended", "entries"))
            outbox.put(started.select(F.col("fingerprint").cast("string").alias("key"), F.col("message").alias("value")), batch_id)

        table.add_records(batch, batch_id, reduce, notify)
        outbox.flush(batch_id)

    outbox.flush(table.version())
    writer = records.where(F.col("topic").isin(list(topics))).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_10_SECONDS)).start()
