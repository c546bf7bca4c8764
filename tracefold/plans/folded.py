"""A table that a stream adds to, batch by batch, and that stays in a few folders.

Every batch becomes a run. When a level holds ``RUNS_PER_LEVEL`` runs, they are
merged into one run of the next level, so that a reader opens a number of
folders that grows with the logarithm of the batches. ``merge`` says how rows
of several runs become one table: sums are added up, of versions the latest
stays, and so on. Reading merges once more, so it has to give the same result
however often it is applied.

Layout under ``root``::

    runs/<batch>-<level>/        the rows of a run that ends with this batch
    seen/<batch>/                offsets of all records counted so far (see ``add_records``)
    _versions/<batch>/           after this batch: which runs hold the table

A version is written last, so a batch counts completely or not at all, and one
that is repeated after a failure replaces its own folders. One stream writes to
a table. Runs that were merged away are deleted if this object wrote them, two
batches later, when no reader of an older version should need them any more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import offsets
from tracefold.plans.store import has_files

RUNS_PER_LEVEL = 6


class FoldedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        self.own: set[str] = set()  # runs that this object wrote
        self.unused: list[list[str]] = []  # own runs that each of the last batches merged away

    def version(self) -> int:
        """The last batch that the table holds, -1 if none."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return -1
        batches = sorted((int(status.getPath().getName()) for status in files.listStatus(path)), reverse=True)
        return next((batch for batch in batches if has_files(self.spark, f"{self.root}/_versions/{batch}")), -1)

    def _runs(self, version: int) -> list[tuple[int, int]]:
        """``(batch, level)`` of the runs that hold the table after a batch, oldest first."""
        if version < 0:
            return []
        rows = self.spark.read.schema("batch int, level int").json(f"{self.root}/_versions/{version}").collect()
        return sorted((row["batch"], row["level"]) for row in rows if row["batch"] is not None)

    def _folder(self, run: tuple[int, int]) -> str:
        return f"{self.root}/runs/{run[0]}-{run[1]}"

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema).limit(0)  # joins with what is known to be empty are left out
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, runs))

    def read(self, *columns: str) -> DataFrame:
        """The whole table; with ``columns``, only these, which have to be enough to merge by."""
        return self.merge(self.parts().select(*columns or "*"))

    def parts(self) -> DataFrame:
        """The rows of all runs as they lie, for readers that sum them up anyway."""
        return self._read(self._runs(self.version()))

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        rows.write.mode("overwrite").parquet(self._folder(run))
        self.own.add(self._folder(run))

    def add(self, rows: DataFrame, batch_id: int, version: int | None = None, stored: Callable[[DataFrame], None] | None = None) -> bool:
        """Add a batch; False if the table already holds it.

        ``stored`` gets the batch's rows as they were written, before the table counts them as its own.
        """
        version = self.version() if version is None else version
        if batch_id <= version:
            return False
        runs, unused = self._runs(version), []
        self._write(rows, (batch_id, 0))
        if stored is not None:
            stored(self._read([(batch_id, 0)]))
        runs.append((batch_id, 0))
        level = 0
        while len(full := [run for run in runs if run[1] == level]) >= RUNS_PER_LEVEL:
            self._write(self.merge(self._read(full)), (batch_id, level + 1))
            runs = [run for run in runs if run[1] != level] + [(batch_id, level + 1)]
            unused += full
            level += 1
        held = F.array(*(F.struct(F.lit(batch).alias("batch"), F.lit(level).alias("level")) for batch, level in runs))
        self.spark.range(1).select(F.inline(held)).coalesce(1).write.mode("overwrite").json(f"{self.root}/_versions/{batch_id}")
        self._drop([self._folder(run) for run in unused])
        return True

    def _drop(self, unused: list[str]) -> None:
        self.unused.append([folder for folder in unused if folder in self.own])
        if len(self.unused) > 2:
            for folder in self.unused.pop(0):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.own.remove(folder)

    def add_records(self, records: DataFrame, batch_id: int, reduce: Callable[[DataFrame], DataFrame],
                    stored: Callable[[DataFrame], None] | None = None) -> bool:
        """Add ``reduce`` of the broker records that no earlier batch held; False if the table already holds the batch.

        ``reduce`` may get copies of a record. Where they matter it drops them
        itself, once the rows are cut to what it needs. The offsets counted so far are kept as intervals, a few for each
        partition of a topic, however many records there were. ``stored`` is that of :meth:`add`.
        """
        version = self.version()
        if batch_id <= version:
            return False
        held, new = offsets.intervals(records), records
        if version >= 0:
            seen = self.spark.read.schema(offsets.SCHEMA).parquet(f"{self.root}/seen/{version}")
            held, new = seen.unionByName(held), offsets.unseen(records, seen, once=False)
        offsets.merged(held).write.mode("overwrite").parquet(f"{self.root}/seen/{batch_id}")
        return self.add(reduce(new), batch_id, version, stored)
