"""Records to publish, stored with the batch that brought them and sent afterwards.

A stream first writes a batch's records here, then commits the batch, then
sends. After a crash between storing and sending, the next start sends what is
left. So nothing is lost, but a record may be sent twice; its key tells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.plans.store import has_files


class Outbox:
    """``(key, value)`` records by batch under ``root``; ``send`` publishes a DataFrame of them and returns once they are acknowledged."""

    def __init__(self, spark: SparkSession, root: str, send: Callable[[DataFrame], None]):
        self.spark, self.root, self.send = spark, root.rstrip("/"), send

    def _batches(self, name: str) -> list[int]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(int(status.getPath().getName()) for status in files.listStatus(path)) if files.exists(path) else []

    def put(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's records, replacing an earlier try; the stored records."""
        records.select("key", "value").write.mode("overwrite").parquet(f"{self.root}/records/{batch_id}")
        return self.spark.read.schema("key string, value string").parquet(f"{self.root}/records/{batch_id}")

    def flush(self, upto: int) -> None:
        """Send the records of all committed batches, those up to ``upto``, that were not sent yet."""
        sent = next((batch for batch in reversed(self._batches("sent")) if has_files(self.spark, f"{self.root}/sent/{batch}")), -1)
        for batch in self._batches("records"):
            if sent < batch <= upto:
                self.send(self.spark.read.schema("key string, value string").parquet(f"{self.root}/records/{batch}"))
                self.spark.range(1).select(F.current_timestamp().alias("sent_at")).coalesce(1).write.mode("overwrite").json(f"{self.root}/sent/{batch}")
