"""Broker records in and out.

The broker source is Spark's Kafka source: it yields records with the fixed
schema below. :func:`read_topics` subscribes to a topic list as a consumer
group; :func:`read_record_files` reads the same records from Parquet files as
they land, for replays, backfills and tests without a broker. Publishing goes
through Spark's Kafka sink with leader acknowledgement.

The Kafka connector is a separate Spark package
(``org.apache.spark:spark-sql-kafka-0-10``); it must be on the classpath for
:func:`read_topics` and :func:`publish`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] | str,
    group_id_prefix: str = "tracefold",
    min_partitions: int | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated topic list as a consumer group; a streaming DataFrame of records.

    ``min_partitions`` splits large topic partitions over more tasks (a busy
    partition is no longer one task); ``max_offsets_per_trigger`` bounds a
    micro-batch so that a backlog drains in batches of known size.
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic_list)
        .option("groupIdPrefix", group_id_prefix)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*RECORD_SCHEMA.fieldNames())


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources list directories; a one-character class on the last
    character turns a single file into a pattern that matches only itself.
    """
    return path[:-1] + "[" + path[-1] + "]" if path and not path.endswith("/") else path


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files under ``path`` (in any subfolder), read as a stream.

    The record schema is declared, not inferred; files are taken in
    modification order, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def publish(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write ``(key, value)`` string records to a topic, leader acknowledgement only.

    Works from a batch DataFrame (returns None) or a streaming one (returns the
    started query, which needs ``checkpoint``).
    """
    options = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "1"}
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        return records.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint).start()
    records.write.format("kafka").options(**options).save()
    return None
