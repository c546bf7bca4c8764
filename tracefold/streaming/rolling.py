"""A store of the last days only, reduced from a record stream in bounded space.

A key's latest message is also its newest. So when that expires, all of its
messages have, and the key can go: no occurrence is ever left without its body.
Expired keys are dropped whenever runs of the table are merged, and the merged
runs are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.operators.messages import LOG_TOPICS, record_entries
from tracefold.operators.reduce import kv_candidates
from tracefold.plans.folded import FoldedTable
from tracefold.streaming.windows import EVERY_10_SECONDS

SCHEMA = "key string, value string, place struct<ts: timestamp, offset: bigint, topic: string, partition: int>"


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.max_by("value", "place").alias("value"), F.max("place").alias("place"))


def rolling_store(spark: SparkSession, root: str, days: int = 7) -> FoldedTable:
    """Store keys whose latest message is at most ``days`` older than the newest message of all."""

    def recent(rows: DataFrame) -> DataFrame:
        newest = rows.agg(F.max("place.ts")).first()[0]
        latest = _latest(rows)
        return latest if newest is None else latest.where(F.col("place.ts") >= F.lit(newest) - F.make_dt_interval(days=F.lit(days)))

    return FoldedTable(spark, root, SCHEMA, recent)


def reduce_recent(records: DataFrame, store: FoldedTable, checkpoint: str, trigger: dict | None = None, topics: Sequence[str] = LOG_TOPICS) -> StreamingQuery:
    """Start the reduction of a record stream into a :func:`rolling_store`; the latest message is the one with the highest record time."""

    def run(batch: DataFrame, batch_id: int) -> None:
        entries = record_entries(batch, topics, keep=("date_key", "body"), dedupe=False)
        rows = kv_candidates(entries.withColumn("seq", F.struct("ts", "offset", "topic", "partition")))
        store.add(_latest(rows.withColumnRenamed("seq", "place")), batch_id)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_10_SECONDS)).start()
