"""Drop lines that occur in many documents.

The number of documents that hold each line is kept in runs: tables of line
hashes, sorted, one for each batch of documents. Runs lie on levels. When a
level holds ``FANOUT`` runs, they are merged into one run on the next. A line
that the runs already know to be repeated is taken out of a new batch by an
anti-join, so settled lines are not stored again.

Lines are compared by a 64-bit hash of their key: the line without white space
at either end and with A to Z in lower case. Empty keys are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.textbytes import SpanHasher, chunks, line_spans, per_text, stripped

FANOUT = 3
SENT_KEYS = 1 << 21  # repeated lines that are sent to every task, 16 MB; if there are more, texts are joined with theirs
RUN_SCHEMA = "key bigint, docs bigint"


def line_keys(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each line's key, 0 for an empty key, and for each text the number of its first line."""
    starts, ends, first = line_spans(data, offsets)
    starts, ends = stripped(data, starts, ends)
    return np.where(starts < ends, hasher(data, starts, ends), np.uint64(0)).view(np.int64), first


class LineRuns:
    """Levelled runs of line hashes in one folder.

    ``history`` lists the runs after each change, so that a new object on the
    folder goes on where the last one ended. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, least_docs: int, resume: bool = False):
        self.spark, self.folder, self.least_docs = spark, folder.rstrip("/"), least_docs
        self.version, self.levels = 0, [[]]
        if resume:
            rows = spark.read.parquet(f"{self.folder}/history")
            latest = rows.join(F.broadcast(rows.agg(F.max("version").alias("version"))), "version").orderBy("level", "run").collect()
            self.version = latest[0]["version"]
            for row in latest:
                self.levels += [[] for _ in range(row["level"] + 1 - len(self.levels))]
                self.levels[row["level"]].append(row["run"])

    def counts(self) -> DataFrame:
        """Documents that hold each line, over all runs."""
        return self._merged([run for level in self.levels for run in level])

    def repeated(self) -> DataFrame:
        """``key`` of each line held by at least ``least_docs`` documents."""
        return self.counts().where(F.col("docs") >= self.least_docs).select("key")

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents: ``key`` and ``docs``, repeats of a key allowed."""
        fresh = batch.groupBy("key").agg(F.sum("docs").alias("docs"))
        if any(self.levels):
            fresh = fresh.join(self.repeated(), "key", "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            runs = self.levels[level]
            self.levels[level] = []
            self._write(self._merged(runs), level + 1)
            level += 1
        self._record()

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        read = self.spark.read.schema(RUN_SCHEMA).parquet(*(f"{self.folder}/{run}" for run in runs))
        return read.groupBy("key").agg(F.sum("docs").alias("docs"))

    def _write(self, run: DataFrame, level: int) -> None:
        self.version += 1
        name = f"run-{self.version:08d}"
        run.sortWithinPartitions("key").write.parquet(f"{self.folder}/{name}")
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)

    def _record(self) -> None:
        rows = [(self.version, level, run) for level, runs in enumerate(self.levels) for run in runs]
        self.spark.createDataFrame(rows, "version bigint, level int, run string").coalesce(1).write.mode("append").parquet(f"{self.folder}/history")


def lines_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``key``: the distinct non-empty lines of each document; ``doc`` stands for its id and text."""
    named = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, end, data, offsets in chunks(batch.column(1)):
                keys, first = line_keys(data, offsets, hasher)
                text = np.repeat(np.arange(row, end), np.diff(first))
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                new &= keys != 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[text[new]]), pa.array(keys[new])], ["doc", "key"])

    return named.mapInArrow(split, "doc bigint, key bigint")


def _without(texts: pa.Array, known: np.ndarray | None, listed: pa.Array | None) -> pa.Array:
    """Each text without its repeated lines, and how many lines it had and lost.

    The keys of these lines are ``known`` for all texts, in order, or ``listed`` for each.
    """
    hasher = SpanHasher(fold_case=True)
    kept, n_lines, n_dropped = [], [], []
    for row, end, data, offsets in chunks(texts):
        keys, first = line_keys(data, offsets, hasher)
        n_lines.append(np.diff(first))
        if known is not None:
            gone = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)
        else:
            lists = [listed[k].values for k in range(row, end)]
            gone = np.concatenate([np.isin(keys[a:b], np.asarray(x) if x is not None else []) for x, a, b in zip(lists, first[:-1], first[1:])])
        lost = per_text(gone, first)
        n_dropped.append(lost)
        for k in range(row, end):
            text = texts[k].as_py()
            if lost[k - row] and text is not None:
                text = "\n".join(line for line, g in zip(text.split("\n"), gone[first[k - row] : first[k - row + 1]]) if not g)
            kept.append(text)
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), join(n_lines), join(n_dropped)], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, least_docs: int, groups: DataFrame | None = None, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the input row, its text without the repeated lines), ``n_lines`` (before) and ``n_dropped``.

    A line goes from every document if at least ``least_docs`` rows hold it.
    Copies of a document repeat all its lines. With ``groups`` (``doc``, the
    64-bit hash of id and text, and ``group``), a line counts once for each
    group of copies. A null text stays null and counts as one empty line; a
    text that loses all its lines becomes empty. ``doc`` is a struct of the
    input's columns, so their names cannot clash.
    """
    spark = docs.sparkSession
    lines = lines_of(docs, id_col, text_col)
    if groups is not None:
        lines = lines.join(groups, "doc").select(F.xxhash64("group").alias("doc"), "key").distinct()
    lines = tables.keep(lines.withColumn("batch", F.pmod("doc", F.lit(batches))), "document-lines")
    runs = LineRuns(spark, tables.new_folder(spark, "line-runs"), least_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("key", F.lit(1).cast("bigint").alias("docs")))
    # Kept as a table, the repeated keys have no partitioning of their own, so
    # Spark shuffles both sides of the join and can split a line that many hold.
    repeated = tables.keep(runs.repeated(), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("doc"))
    text, result = F.col("row").getField(text_col), "text string, n_lines bigint, n_dropped bigint"
    if repeated.count() <= SENT_KEYS:
        known = np.sort(repeated.toPandas()["key"].to_numpy(np.int64))
        changed = rows.withColumn("new", F.arrow_udf(lambda texts: _without(texts, known, None), result)(text))
    else:
        held = lines if groups is None else lines_of(docs, id_col, text_col)
        dropped = held.join(repeated, "key").groupBy("doc").agg(F.collect_set("key").alias("dropped"))
        changed = rows.join(dropped, "doc", "left").withColumn("new", F.arrow_udf(lambda texts, listed: _without(texts, None, listed), result)(text, "dropped"))
    return changed.select(F.col("row").withField(f"`{text_col}`", F.col("new.text")).alias("doc"), "new.n_lines", "new.n_dropped")
