"""Key-value stores: upsert ``(key, value)`` rows, delete keys, and load keys by prefix.

Both kinds of store have the same three methods:

* :class:`RedisStore`, a Redis server or cluster. It needs the ``redis`` Python
  package on the executors. Every writing task opens one connection and sends
  its rows in pipelined chunks. Readers stream Arrow batches; the nodes of a
  cluster are split by hash slots, so many tasks share a node.
* :class:`FolderStore`, a folder in any filesystem that Spark knows. Every
  write adds a table to it, and Spark finds the latest write of each key. It
  exchanges snapshots and stands in where there is no server.

No write sets an expiry.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.session import ship_code

HASH_SLOTS = 16384  # of a Redis cluster
ROW_SCHEMA = "key string, value string"


class FolderStore:
    """Keys and values in a folder; each write is a table of its own, numbered by the driver's clock."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def upsert(self, rows: DataFrame, expired: bool = False) -> None:
        """Write ``(key, value)`` rows. Null values are skipped, or kept as the mark of an expired key."""
        rows = rows.select("key", "value")
        self._add((rows if expired else rows.where("value IS NOT NULL")).withColumn("deleted", F.lit(False)))

    def delete(self, keys: DataFrame) -> None:
        """Delete every ``key``; others are ignored."""
        self._add(keys.select("key", F.lit(None).cast("string").alias("value"), F.lit(True).alias("deleted")))

    def _add(self, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.root}/written={time.time_ns()}")

    def read(self, prefix: str = "") -> DataFrame:
        """``(key, value)`` of every key that starts with ``prefix``, each once."""
        rows = self.spark.read.schema(f"{ROW_SCHEMA}, deleted boolean, written bigint").parquet(self.root)
        latest = rows.where(F.col("key").startswith(prefix)).groupBy("key").agg(F.max_by(F.struct("value", "deleted"), "written").alias("row"))
        return latest.where("NOT row.deleted").select("key", "row.value")


def _connect(node: str, db: int):
    try:
        import redis
    except ImportError as exc:
        raise ImportError("the redis package is needed to talk to a Redis store") from exc
    host, _, port = node.partition(":")
    return redis.Redis(host=host, port=int(port or 6379), db=db)


def _connect_cluster(node: str):
    from redis.cluster import RedisCluster

    host, _, port = node.partition(":")
    return RedisCluster(host=host, port=int(port or 6379))


class RedisStore:
    """A Redis server (``nodes`` has one address) or, with ``cluster``, the nodes that hold a cluster's keys."""

    def __init__(self, spark: SparkSession, nodes: Sequence[str], db: int = 0, cluster: bool = False, splits: int = 16, chunk_size: int = 500):
        if len(nodes) != 1 and not cluster:
            raise ValueError("several nodes need cluster=True")
        self.spark, self.nodes, self.db, self.cluster, self.splits, self.chunk_size = spark, list(nodes), db, cluster, splits, chunk_size

    def upsert(self, rows: DataFrame) -> None:
        """Write ``(key, value)`` rows; null values are skipped."""
        self._send(rows.where("value IS NOT NULL").select("key", "value"), lambda pipe, row: pipe.set(row["key"], row["value"]))

    def delete(self, keys: DataFrame) -> None:
        """Delete every ``key``; others are ignored."""
        self._send(keys.select("key"), lambda pipe, row: pipe.delete(row["key"]))

    def _send(self, rows: DataFrame, command) -> None:
        ship_code()
        node, db, cluster, chunk_size = self.nodes[0], self.db, self.cluster, self.chunk_size

        def send(part: Iterable) -> None:
            client = _connect_cluster(node) if cluster else _connect(node, db)
            try:
                while chunk := list(itertools.islice(part, chunk_size)):
                    pipe = client.pipeline() if cluster else client.pipeline(transaction=False)
                    for row in chunk:
                        command(pipe, row)
                    pipe.execute()
            finally:
                client.close()

        rows.foreachPartition(send)

    def read(self, prefix: str = "") -> DataFrame:
        """``(key, value)`` of every key that starts with ``prefix``, each once."""
        ship_code()
        self.spark.dataSource.register(_data_source_class())
        options = {"nodes": ",".join(self.nodes), "db": self.db, "cluster": self.cluster, "splits": self.splits, "prefix": prefix, "chunk": self.chunk_size}
        # A scan may list a key twice while the server resizes its table.
        return self.spark.read.format("tracefold_redis").options(**options).load().dropDuplicates(["key"])


def _listed_keys(client, prefix: str, slots: range | None, count: int) -> Iterator[list[bytes]]:
    """Chunks of a node's keys under ``prefix``: those of some hash slots, or all."""
    if slots is None:
        pattern = "".join("\\" + c if c in "*?[]\\" else c for c in prefix) + "*"
        keys = client.scan_iter(match=pattern, count=count)
    else:
        listed = (client.execute_command("CLUSTER GETKEYSINSLOT", slot, client.execute_command("CLUSTER COUNTKEYSINSLOT", slot)) for slot in slots)
        keys = (key for slot in listed for key in slot if key.startswith(prefix.encode()))
    while chunk := list(itertools.islice(keys, count)):
        yield chunk


def _data_source_class():
    import pyarrow as pa
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class KeyRange(InputPartition):
        def __init__(self, node: str, slots: range | None):
            super().__init__((node, slots))
            self.node, self.slots = node, slots

    class Reader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def partitions(self):
            nodes = self.options["nodes"].split(",")
            if self.options["cluster"].lower() != "true":
                return [KeyRange(node, None) for node in nodes]
            step = -(-HASH_SLOTS // int(self.options["splits"]))
            return [KeyRange(node, range(slot, min(slot + step, HASH_SLOTS))) for node in nodes for slot in range(0, HASH_SLOTS, step)]

        def read(self, partition):
            client = _connect(partition.node, int(self.options["db"]))
            try:
                for keys in _listed_keys(client, self.options["prefix"], partition.slots, int(self.options["chunk"])):
                    pipe = client.pipeline(transaction=False)
                    for key in keys:
                        pipe.get(key)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()).cast(pa.string()) for x in (keys, pipe.execute())], ["key", "value"])
            finally:
                client.close()

    class RedisSource(DataSource):
        """``spark.read.format("tracefold_redis")``; the options are the arguments of :class:`RedisStore`."""

        @classmethod
        def name(cls):
            return "tracefold_redis"

        def schema(self):
            return ROW_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

    return RedisSource
