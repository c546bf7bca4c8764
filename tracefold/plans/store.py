"""The reduced store: occurrence index and trace dictionary written batch by batch.

Layout under ``root``::

    rows/gen=<g>/batch_id=<n>/collection=log/         key = date_key, fingerprint, seq
    rows/gen=<g>/batch_id=<n>/collection=hashes/      key = fingerprint text, fingerprint, body, seq
    rows/gen=<g>/batch_id=<n>/collection=quarantine/  key = seq text, body = message, reason, seq
    preview/gen=<g>/batch_id=<n>/                     up to ten raw records of batch n
    _commits/gen=<g>/batch_id=<n>/                    marker written after the rows of batch n
    _owner/                                   the streaming checkpoint this store belongs to
    base/v=<k>/collection=<c>/day=<d>/        run k: the occurrences (by parsed day) and dictionary of folded batches
    _base/v=<k>/                              marker of run k: which batches and older runs it holds
    loaded/v=<k>/collection=<c>/              entries of the k-th snapshot that was loaded from elsewhere
    _loaded/v=<k>/                            marker written after them
    expired/v=<k>/, _expired/v=<k>/           keys that the k-th expiry removed, and its marker

The occurrence table and the dictionary table are the ``log`` and ``hashes``
partitions of one write. A batch is one pass over its messages: each message
becomes its candidate rows (an occurrence and a dictionary entry, or one
quarantine row), a single aggregation keeps the latest row per collection and
key, and one write lays the result out by collection. A backfill over a whole
table therefore reads it once, and a hot trace is one partial row per task.

Batches written after compaction ``k`` go to generation ``k + 1``. A compaction
folds one generation into a run. Only when ``RUNS_PER_LEVEL`` runs of one level
have gathered are they merged into one of the next, so a fold rewrites little and
old runs stay untouched most of the time. Readers list the current generation
and the runs in use, a number that grows with the logarithm of the batches; the
per-batch reports read every generation.

Runs are sorted by key, occurrences within the day of their parsed date, and have
Bloom filters of their keys. So a report of one day opens that day's files, and a
lookup of some keys skips the parts of files that do not hold them.

Writes are idempotent: a batch overwrites its own folder, then writes its
marker, and a batch that already has a marker is skipped. Readers use only
marked batches, so a batch that failed half way is invisible until its retry
has finished. Readers resolve each key to the row with the highest
``(seq, batch_id)``, which makes the result independent of how messages fell
into batches. A store belongs to one checkpoint, because a new checkpoint
numbers its batches from 0 again; opening it with another one is refused.

Expired keys are listed with the position of their latest message. Readers leave out
what is not newer, and folds no longer copy it, so a key can come back with a new
message.

Loaded snapshots are not batches: they take no batch numbers and have no arrival
position. A key keeps its loaded value until a message brings another one,
whatever stream the messages come from.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.functions.dates import parse_lenient_12h
from tracefold.functions.fingerprint import java_string_hash, xxhash64_fingerprint
from tracefold.functions.keys import DICTIONARY_PREFIX, OCCURRENCE_PREFIX, key_date_text
from tracefold.functions.text import body_of, date_key_of, fail_on_malformed, has_bracket, malformed_reason
from tracefold.operators.reduce import to_kv
from tracefold.operators.snapshot import timeline_report

ROWS = "rows"
PREVIEW = "preview"
COMMITS = "_commits"
OWNER = "_owner"
BASE = "base"
BASE_MARKERS = "_base"
RUNS_PER_LEVEL = 4
LOADED = "loaded"
LOADED_MARKERS = "_loaded"
EXPIRED = "expired"
EXPIRED_MARKERS = "_expired"
LOG, HASHES, QUARANTINE = "log", "hashes", "quarantine"


class Run(NamedTuple):
    """Folded batches: run ``v`` holds the batches up to ``upto_batch``, and replaces all runs from ``oldest`` on."""

    v: int
    upto_batch: int
    oldest: int
    level: int


class StoreOwnershipError(RuntimeError):
    """The store was written under another streaming checkpoint."""


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files that a committed Spark write left there.

    The listing stops at the first such file. Hidden files, which an
    unfinished write leaves, do not count.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    above = len(files.makeQualified(folder).toString())
    listed = files.listFiles(folder, True)
    while listed.hasNext():
        steps = listed.next().getPath().toString()[above:].strip("/").split("/")
        if not any(step.startswith(("_", ".")) for step in steps):
            return True
    return False


def _row(collection: str, key: Column, fingerprint: Column, body: Column, reason: Column, fp_type: str) -> Column:
    return F.struct(
        F.lit(collection).alias("collection"),
        key.cast("string").alias("key"),
        fingerprint.cast(fp_type).alias("fingerprint"),
        body.cast("string").alias("body"),
        reason.cast("string").alias("reason"),
    )


def candidate_rows(messages: DataFrame, on_malformed: str = "drop", algo: str = "java32", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message of ``(seq, message, *keep)`` as its candidate store rows, in one projection.

    A usable message gives an occurrence row and a dictionary row; a
    malformed one gives a quarantine row, or fails the job when
    ``on_malformed="fail"``.
    """
    msg = F.col("message")
    bad = msg.isNull() | ~has_bracket(msg)
    date_key = date_key_of(msg)
    if on_malformed == "fail":
        messages = messages.filter(fail_on_malformed(msg, F.col("seq")))
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    body = F.when(~bad, body_of(msg))
    split = messages.select("seq", "message", date_key.alias("date_key"), body.alias("body"), bad.alias("bad"), *keep)
    fp_type = "int" if algo == "java32" else "bigint"
    hashed = java_string_hash(F.col("body")) if algo == "java32" else xxhash64_fingerprint(F.col("body"))
    split = split.withColumn("fingerprint", hashed)
    none = F.lit(None)
    rows = F.when(
        F.col("bad"),
        F.array(_row(QUARANTINE, F.col("seq"), none, F.col("message"), malformed_reason(F.col("message")), fp_type)),
    ).otherwise(
        F.array(
            _row(LOG, F.col("date_key"), F.col("fingerprint"), none, none, fp_type),
            _row(HASHES, F.col("fingerprint"), F.col("fingerprint"), F.col("body"), none, fp_type),
        )
    )
    return split.select(F.inline(rows), "seq", *keep)


def entry_rows(entries: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Candidate store rows of an entry table, plus quarantine rows of ``(seq, message, reason)``."""
    fp_type = entries.schema["fingerprint"].dataType.simpleString()
    none = F.lit(None)
    pair = F.array(
        _row(LOG, F.col("date_key"), F.col("fingerprint"), none, none, fp_type),
        _row(HASHES, F.col("fingerprint"), F.col("fingerprint"), F.col("body"), none, fp_type),
    )
    rows = entries.select(F.inline(pair), "seq")
    if quarantine is not None:
        bad = quarantine.select(
            F.inline(F.array(_row(QUARANTINE, F.col("seq"), none, F.col("message"), F.col("reason"), fp_type))), "seq"
        )
        rows = rows.unionByName(bad)
    return rows


def resolve(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per collection and key (and value of ``within``): the candidate with the highest ``seq``."""
    latest = rows.groupBy(*within, "collection", "key").agg(
        F.max_by(F.struct("fingerprint", "body", "reason"), "seq").alias("v"), F.max("seq").alias("seq")
    )
    return latest.select(*within, "collection", "key", "v.fingerprint", "v.body", "v.reason", "seq")


class ParquetStore:
    """Occurrence index and trace dictionary as batch-partitioned Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _generation(self) -> int:
        return _next_generation(self._runs())

    def _partition(self, name: str, batch_id: int, generation: int | None = None) -> str:
        gen = self._generation() if generation is None else generation
        return f"{self.root}/{name}/gen={gen}/batch_id={batch_id}"

    # -- ownership -----------------------------------------------------------
    def claim(self, checkpoint: str) -> None:
        """Bind the store to ``checkpoint``; refuse a store already bound to another one."""
        owner_path = self._table(OWNER)
        if has_files(self.spark, owner_path):
            owners = [r["checkpoint"] for r in self.spark.read.schema("checkpoint string").json(owner_path).collect()]
            if owners and owners[0] != checkpoint:
                raise StoreOwnershipError(f"store {self.root} belongs to checkpoint {owners[0]}, not {checkpoint}")
            return
        self.spark.createDataFrame([(checkpoint,)], "checkpoint string").coalesce(1).write.mode("overwrite").json(owner_path)

    # -- writing -------------------------------------------------------------
    def is_committed(self, batch_id: int, runs: list[Run] | None = None) -> bool:
        """Whether batch ``batch_id`` is folded into a run or has its marker in the current generation."""
        runs = self._runs() if runs is None else runs
        if runs and batch_id <= runs[0].upto_batch:
            return True
        return has_files(self.spark, self._partition(COMMITS, batch_id, _next_generation(runs)))

    def _write(self, rows: DataFrame, batch_id: int, preview: DataFrame | None) -> bool:
        runs = self._runs()
        if self.is_committed(batch_id, runs):
            return False
        gen = _next_generation(runs)
        resolve(rows).write.mode("overwrite").partitionBy("collection").parquet(self._partition(ROWS, batch_id, gen))
        if preview is not None:
            preview.write.mode("overwrite").parquet(self._partition(PREVIEW, batch_id, gen))
        self.commit(batch_id, gen)
        return True

    def write_messages(
        self, messages: DataFrame, batch_id: int, on_malformed: str = "drop", preview: DataFrame | None = None,
        algo: str = "java32",
    ) -> bool:
        """Reduce batch ``batch_id`` of ``(seq, message)`` rows in one pass; False when already committed."""
        return self._write(candidate_rows(messages, on_malformed, algo), batch_id, preview)

    def write_batches(self, messages: DataFrame, on_malformed: str = "drop") -> None:
        """Write many batches of ``(batch_id, seq, message)`` rows at once, each to its own partition.

        Batches that are already committed are skipped. The markers follow
        once all rows are written.
        """
        runs = self._runs()
        generation = _next_generation(runs)
        new = messages.join(self._committed_in(generation), "batch_id", "left_anti")
        if runs:
            new = new.where(F.col("batch_id") > runs[0].upto_batch)
        rows = resolve(candidate_rows(new, on_malformed, keep=("batch_id",)), ("batch_id",)).repartition("batch_id", "collection")
        _replace(rows, "batch_id", "collection").parquet(f"{self._table(ROWS)}/gen={generation}")
        markers = new.select("batch_id").distinct().withColumn("committed_at", F.current_timestamp())
        _replace(markers, "batch_id").json(f"{self._table(COMMITS)}/gen={generation}")

    def load_snapshot(self, kv: DataFrame) -> int:
        """Load the entries of a key-value snapshot; returns how many keys were skipped.

        Messages replace what was loaded, whether they are reduced before or
        after. A later snapshot replaces the values of an earlier one. Keys
        outside both collections, null values and fingerprints that are not
        32-bit numbers in plain decimal are skipped. Load while no stream runs.
        """
        rows = kv.select("key", "value").distinct()
        occurrence = F.col("key").startswith(OCCURRENCE_PREFIX)
        date_key = F.substr(F.col("key"), F.lit(len(OCCURRENCE_PREFIX) + 1))
        text = F.when(occurrence, F.col("value")).when(
            F.col("key").startswith(DICTIONARY_PREFIX), F.substr(F.col("key"), F.lit(len(DICTIONARY_PREFIX) + 1)))
        fingerprint = text.try_cast("int")
        usable = F.col("value").isNotNull() & F.coalesce(fingerprint.cast("string") == text, F.lit(False))
        none = F.lit(None)
        row = F.when(occurrence, _row(LOG, date_key, fingerprint, none, none, "int")).otherwise(
            _row(HASHES, fingerprint, fingerprint, F.col("value"), none, "int"))
        number = len(self._snapshots())
        loaded = rows.where(usable).select(row.alias("row")).select("row.*")
        loaded.write.mode("overwrite").partitionBy("collection").parquet(f"{self._table(LOADED)}/v={number}")
        self._mark(f"{self._table(LOADED_MARKERS)}/v={number}")
        return rows.where(~usable).count()

    def _snapshots(self) -> list[str]:
        """Folders of the snapshots that were loaded completely, oldest first."""
        return self._numbered(LOADED, LOADED_MARKERS)

    def _numbered(self, name: str, markers: str) -> list[str]:
        number = 0
        while has_files(self.spark, f"{self._table(markers)}/v={number}"):
            number += 1
        return [f"{self._table(name)}/v={k}" for k in range(number)]

    # -- expiry --------------------------------------------------------------
    def expire(self, before: dt.date) -> None:
        """Remove the occurrences dated before a day, and the bodies that no other occurrence uses.

        Occurrences whose date does not parse stay, and so do bodies that no
        occurrence used. Run it while no batch is written.
        """
        runs, number = self._runs(), len(self._numbered(EXPIRED, EXPIRED_MARKERS))
        old = F.coalesce(_day_of(F.col("date_key")) < F.lit(before), F.lit(False))
        occurrences = self.occurrences(runs).withColumn("old", old)
        unused = occurrences.groupBy("fingerprint").agg(F.bool_and("old").alias("unused")).where("unused").select(F.col("fingerprint").alias("of"))
        bodies = self.dictionary(runs).join(unused, F.col("fingerprint") == F.col("of"))
        gone = occurrences.where("old").select(F.lit(LOG).alias("collection"), F.col("date_key").alias("key"), "last_seq")
        gone = gone.unionByName(bodies.select(F.lit(HASHES).alias("collection"), F.col("fingerprint").cast("string").alias("key"), "last_seq"))
        gone.write.mode("overwrite").parquet(f"{self._table(EXPIRED)}/v={number}")
        self._mark(f"{self._table(EXPIRED_MARKERS)}/v={number}")

    def _unexpired(self, rows: DataFrame | None, collection: str) -> DataFrame | None:
        folders = self._numbered(EXPIRED, EXPIRED_MARKERS)
        if rows is None or not folders:
            return rows
        for folder in folders:  # the type of the positions can differ between them
            gone = self.spark.read.parquet(folder).where(F.col("collection") == collection).select(F.col("key").alias("gone"), "last_seq")
            older = F.col("seq").isNull() | (F.col("seq") <= F.col("last_seq").cast(rows.schema["seq"].dataType))
            rows = rows.join(gone, (F.col("key") == F.col("gone")) & older, "left_anti")
        return rows

    def _loaded_rows(self, collection: str, like: DataFrame | None) -> DataFrame | None:
        """Loaded entries as rows that come before all others; ``like`` has the columns they are put together with."""
        loaded = None
        for number, folder in enumerate(folders := self._snapshots()):
            rows = self.spark.read.schema("key string, fingerprint int, body string, reason string, collection string").parquet(folder)
            rows = rows.where(F.col("collection") == collection).withColumn("batch_id", F.lit(number - len(folders)))
            loaded = rows if loaded is None else loaded.unionByName(rows)
        if loaded is None:
            return None
        position = like.schema["seq"].dataType if like is not None else "bigint"
        return loaded.withColumn("seq", F.lit(None).cast(position))

    def write_batch(
        self, entries: DataFrame, batch_id: int, quarantine: DataFrame | None = None, preview: DataFrame | None = None
    ) -> bool:
        """Write batch ``batch_id`` of an entry table; False when the batch was already committed."""
        return self._write(entry_rows(entries, quarantine), batch_id, preview)

    def commit(self, batch_id: int, generation: int | None = None) -> None:
        self._mark(self._partition(COMMITS, batch_id, generation))

    def _mark(self, folder: str) -> None:
        marker = self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
        marker.coalesce(1).write.mode("overwrite").json(folder)

    # -- reading -------------------------------------------------------------
    def _committed_in(self, generation: int | None) -> DataFrame:
        """``(gen, batch_id)`` with a commit marker, in one generation or (``None``) in all."""
        path = self._table(COMMITS) if generation is None else f"{self._table(COMMITS)}/gen={generation}"
        if not has_files(self.spark, path):
            return self.spark.createDataFrame([], "gen int, batch_id int")
        if generation is None:
            markers = self.spark.read.schema("committed_at timestamp, gen int, batch_id int").json(path)
            return markers.select("gen", "batch_id").distinct()
        markers = self.spark.read.schema("committed_at timestamp, batch_id int").json(path)
        return markers.select(F.lit(generation).alias("gen"), "batch_id").distinct()

    def committed(self) -> DataFrame:
        """Batch ids with a commit marker, in every generation."""
        return self._committed_in(None).select("batch_id").distinct()

    def _runs(self) -> list[Run]:
        """The runs in use, newest first."""
        path = self._table(BASE_MARKERS)
        if not has_files(self.spark, path):
            return []
        markers = self.spark.read.schema("upto_batch int, oldest int, level int, v int").json(path)
        runs: list[Run] = []
        for row in markers.orderBy(F.desc("v")).collect():  # one marker for each fold
            if not runs or row["v"] < runs[-1].oldest:
                runs.append(Run(row["v"], row["upto_batch"], row["oldest"], row["level"]))
        return runs

    def _batches(
        self, collection: str, after: int | None = None, all_generations: bool = False, generation: int | None = None
    ) -> DataFrame | None:
        """Committed batch rows of one collection: the current generation, or every generation.

        Reading one generation lists only its folders, so folded generations
        cost nothing however many batches they hold.
        """
        if all_generations:
            path = self._table(ROWS)
            if not has_files(self.spark, path):
                return None
            rows = self.spark.read.option("basePath", path).parquet(path).filter(F.col("collection") == collection)
            rows = rows.join(self._committed_in(None), ["gen", "batch_id"], "left_semi").drop("gen")
        else:
            gen = self._generation() if generation is None else generation
            path = f"{self._table(ROWS)}/gen={gen}"
            if not has_files(self.spark, path):
                return None
            rows = self.spark.read.option("basePath", path).parquet(path).filter(F.col("collection") == collection)
            rows = rows.join(self._committed_in(gen).select("batch_id"), "batch_id", "left_semi")
        if after is not None:
            rows = rows.filter(F.col("batch_id") > after)
        return rows

    def _run_rows(self, runs: list[Run], collection: str, day: dt.date | None = None) -> DataFrame | None:
        if not runs:
            return None
        path = f"{self.root}/{BASE}"
        rows = self.spark.read.option("basePath", path).parquet(*(f"{path}/v={run.v}" for run in runs))
        rows = rows.filter(F.col("collection") == collection)
        return (rows if day is None else rows.filter(F.col("day") == F.lit(day))).drop("v", "day")

    def _rows(self, collection: str, runs: list[Run] | None = None, day: dt.date | None = None) -> tuple[DataFrame | None, bool]:
        """The runs in use and the committed batches written since, and whether a key can have several rows.

        Within a single run each key has one row. ``runs`` are the runs already
        looked up for this read, if any, so that one read looks them up once.
        """
        runs = self._runs() if runs is None else runs
        batches = self._batches(collection, after=runs[0].upto_batch if runs else None, generation=_next_generation(runs))
        folded = self._run_rows(runs, collection, day)
        parts = [self._loaded_rows(collection, folded if batches is None else batches), folded, batches]
        if day is not None:
            parts = [rows if rows is None else rows.filter(_day_of(F.col("key")) == F.lit(day)) for rows in parts]
        parts = [rows for rows in parts if rows is not None]
        if not parts:
            return None, False
        several = len(runs) != 1 or len(parts) > 1
        return self._unexpired(functools.reduce(DataFrame.unionByName, parts), collection), several

    def occurrences(self, runs: list[Run] | None = None, day: dt.date | None = None) -> DataFrame:
        """``(date_key, fingerprint, last_seq)`` resolved over all committed batches, or only those whose date parses to ``day``."""
        rows, several = self._rows(LOG, runs, day)
        if rows is None:
            return self.spark.createDataFrame([], "date_key string, fingerprint int, last_seq bigint")
        if not several:
            return rows.select(F.col("key").alias("date_key"), "fingerprint", F.col("seq").alias("last_seq"))
        # fingerprints are INT for the Java hash and BIGINT for xxhash64
        order = F.struct("seq", "batch_id")
        return rows.groupBy(F.col("key").alias("date_key")).agg(
            F.max_by("fingerprint", order).alias("fingerprint"), F.max("seq").alias("last_seq")
        )

    def dictionary(self, runs: list[Run] | None = None) -> DataFrame:
        """``(fingerprint, body, last_seq)`` resolved over all committed batches."""
        rows, several = self._rows(HASHES, runs)
        if rows is None:
            return self.spark.createDataFrame([], "fingerprint int, body string, last_seq bigint")
        return _latest_bodies(rows) if several else rows.select("fingerprint", "body", F.col("seq").alias("last_seq"))

    def kv(self) -> DataFrame:
        """The store as prefixed ``(key, value)`` rows."""
        runs = self._runs()
        return to_kv(self.occurrences(runs), self.dictionary(runs))

    def last_day(self) -> dt.date | None:
        """The last day that folded occurrences have a date on, read from the names of the folders."""
        if not (runs := self._runs()):
            return None
        path = f"{self.root}/{BASE}"
        rows = self.spark.read.option("basePath", path).parquet(*(f"{path}/v={run.v}" for run in runs))
        return rows.agg(F.max("day")).first()[0]

    def timeline(self, day: dt.date) -> DataFrame:
        """``(ts, line)``: the printed timeline of one day, in time order. A fingerprint is looked up under a key of the same day."""
        occurrences = self.occurrences(day=day)
        return timeline_report(to_kv(occurrences, self.spark.createDataFrame([], "fingerprint int, body string")))

    def lookup(self, date_keys: Sequence[str] = (), fingerprints: Sequence[int] = ()) -> DataFrame:
        """``(key, value)`` of some occurrences and bodies; those that the store does not hold are left out.

        Each key is a condition of its own, because Parquet tests a long list
        of values only by its least and greatest.
        """
        same = lambda name, wanted: functools.reduce(Column.__or__, (F.col(name) == value for value in wanted), F.lit(False))
        runs = self._runs()
        dictionary, _ = self._rows(HASHES, runs)
        bodies = self.dictionary(runs) if dictionary is None else _latest_bodies(dictionary.where(same("key", map(str, fingerprints))))
        return to_kv(self.occurrences(runs).where(same("date_key", date_keys)), bodies)

    def batch_rows(self) -> DataFrame:
        """``(batch_id, collection, key, value)``: what each committed batch wrote."""
        occ, dic = self._batches(LOG, all_generations=True), self._batches(HASHES, all_generations=True)
        if occ is None or dic is None:
            return self.spark.createDataFrame([], "batch_id bigint, collection string, key string, value string")
        occ_rows = occ.select(
            F.col("batch_id").cast("bigint"), F.lit(LOG).alias("collection"), "key",
            F.col("fingerprint").cast("string").alias("value"),
        )
        dic_rows = dic.select(
            F.col("batch_id").cast("bigint"), F.lit(HASHES).alias("collection"), "key", F.col("body").alias("value")
        )
        return occ_rows.unionByName(dic_rows)

    def dictionary_churn(self) -> DataFrame:
        """``(fingerprint, batches, body_changes)``: how often each fingerprint's stored body changed.

        Batches are taken in ``batch_id`` order; a change is a batch whose
        body for the fingerprint differs from the one before. Bodies are
        compared by their 64-bit hash, so the window over one fingerprint's
        batches holds a few fixed-width columns per batch, however hot the
        trace. Only committed batches count.
        """
        rows = self._batches(HASHES, all_generations=True)
        if rows is None:
            return self.spark.createDataFrame([], "fingerprint int, batches bigint, body_changes bigint")
        per_batch = rows.select("fingerprint", "batch_id", F.xxhash64("body").alias("body_hash"))
        previous = F.lag("body_hash").over(Window.partitionBy("fingerprint").orderBy("batch_id"))
        changed = per_batch.withColumn("changed", previous.isNotNull() & (previous != F.col("body_hash")))
        return changed.groupBy("fingerprint").agg(
            F.count(F.lit(1)).alias("batches"), F.count_if(F.col("changed")).alias("body_changes")
        )

    def quarantined(self) -> DataFrame:
        """``(seq, message, reason, batch_id)`` of the rows set aside by committed batches."""
        rows = self._batches(QUARANTINE, all_generations=True)
        if rows is None:
            return self.spark.createDataFrame([], "seq bigint, message string, reason string, batch_id int")
        return rows.select(F.col("seq"), F.col("body").alias("message"), "reason", "batch_id")

    def previews(self) -> DataFrame | None:
        path = self._table(PREVIEW)
        if not has_files(self.spark, path):
            return None
        rows = self.spark.read.option("basePath", path).parquet(path)
        return rows.join(self._committed_in(None), ["gen", "batch_id"], "left_semi").drop("gen")

    # -- compaction ----------------------------------------------------------
    def compact(self) -> int | None:
        """Fold the current generation into a new run; returns the newest run's number.

        If the newest level is full, its runs are folded in as well, and so on
        up the levels. The new run becomes visible only when its marker is
        written, so readers see the old or the new state, never a mix. Batches
        written afterwards go to a new generation folder. Folders are kept;
        nothing is deleted. Run it from the stream (``compact_every``) or
        while the stream is stopped, so that no batch commits during a fold.
        """
        runs = self._runs()
        version = _next_generation(runs)
        upto = self._committed_in(version).agg(F.max("batch_id").alias("upto")).first()["upto"]
        if upto is None:
            return runs[0].v if runs else None
        level, merged = 0, []
        while len(same := [run for run in runs if run.level == level]) >= RUNS_PER_LEVEL - 1:
            merged += same
            level += 1
        oldest = min((run.oldest for run in merged), default=version)
        order = F.struct("seq", "batch_id")
        folded = None
        for collection in (LOG, HASHES):
            for rows in (self._batches(collection, generation=version), self._run_rows(merged, collection)):
                rows = self._unexpired(rows, collection)
                if rows is not None:
                    folded = rows if folded is None else folded.unionByName(rows)
        latest = folded.groupBy("collection", "key").agg(F.max_by(F.struct("fingerprint", "body", "reason", "seq", "batch_id"), order).alias("row"))
        result = latest.select("collection", "key", "row.*", F.when(F.col("collection") == LOG, _day_of(F.col("key"))).alias("day"))
        layout = ["collection", "day", "key"]
        writer = result.repartitionByRange(*layout).sortWithinPartitions(*layout).write.mode("overwrite").partitionBy("collection", "day")
        writer.option("parquet.bloom.filter.enabled#key", "true").parquet(f"{self.root}/{BASE}/v={version}")
        marker = self.spark.createDataFrame([(upto, oldest, level)], "upto_batch int, oldest int, level int")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/{BASE_MARKERS}/v={version}")
        return version


def _latest_bodies(rows: DataFrame) -> DataFrame:
    order = F.struct("seq", "batch_id")
    return rows.groupBy("fingerprint").agg(F.max_by("body", order).alias("body"), F.max("seq").alias("last_seq"))


def _day_of(date_key: Column) -> Column:
    """The day of an occurrence's date, read as the timeline reads it; null when it does not parse."""
    return F.to_date(parse_lenient_12h(key_date_text(F.concat(F.lit(OCCURRENCE_PREFIX), date_key))))


def _replace(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """A writer that replaces only the partitions that ``rows`` has."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)


def _next_generation(runs: list[Run]) -> int:
    """Batches written after run ``k`` go to generation ``k + 1``; before any, to 0."""
    return runs[0].v + 1 if runs else 0
