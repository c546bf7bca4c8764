"""Streaming reductions and windows over landed files and record files made up for the tests."""

from pyspark.sql import functions as F

from golden import GOLDEN_MESSAGES, golden_frame
from landing_files import write_landed
from tracefold.files import drain, reduce_landing
from tracefold.operators import messages, reduce
from tracefold.plans.store import ParquetStore
from tracefold.sources.landing import read_directory

NOW = {"availableNow": True}
FILES = [("landing/day1/a.jsonl", GOLDEN_MESSAGES[0:2]), ("landing/day1/b.jsonl", GOLDEN_MESSAGES[2:4]),
         ("landing/day2/c.jsonl", GOLDEN_MESSAGES[4:])]


def _want(spark):
    return sorted(reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop")).collect())


def test_stream_equals_batch(spark, scratch):
    landing = f"{scratch}/in"
    for rank, (name, rows) in enumerate(FILES):
        write_landed(landing, name, rows, rank)
    store = ParquetStore(spark, f"{scratch}/store")
    drain(reduce_landing(spark, landing, store, f"{scratch}/checkpoint", NOW, preview_rows=10))
    assert sorted(store.kv().collect()) == _want(spark)
    batches = sorted(r["batch_id"] for r in store.committed().collect())
    assert batches == [0, 1, 2]
    assert sorted((r["seq"], r["reason"]) for r in store.quarantined().collect()) == [(11, "no_bracket"), (12, "null")]
    previews = store.previews()
    per_batch = sorted((r["batch_id"], r["count"]) for r in previews.groupBy("batch_id").count().collect())
    assert per_batch == [(0, 2), (1, 2), (2, 9)]


def test_restart_reads_only_new_files(spark, scratch):
    landing = f"{scratch}/in"
    for rank, (name, rows) in enumerate(FILES[:2]):
        write_landed(landing, name, rows, rank)
    store = ParquetStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    drain(reduce_landing(spark, landing, store, checkpoint, NOW))
    write_landed(landing, FILES[2][0], FILES[2][1], 2)
    drain(reduce_landing(spark, landing, store, checkpoint, NOW))
    assert sorted(r["batch_id"] for r in store.committed().collect()) == [0, 1, 2]
    assert sorted(store.kv().collect()) == _want(spark)
    # nothing new: a restart changes nothing
    drain(reduce_landing(spark, landing, store, checkpoint, NOW))
    assert sorted(store.kv().collect()) == _want(spark)


def test_directory_rows_keep_multiline_messages(spark, scratch):
    landing = f"{scratch}/in"
    rows = [(1, "[2024-01-01 09:30:39,835] ERROR x\n\tat a.B(C.java:1)\r\n"), (2, None), (3, "é😀 ]")]
    write_landed(landing, "landing/d/a.jsonl", rows, 0)
    stream = read_directory(spark, landing)
    q = stream.writeStream.format("memory").queryName("landed_rows").trigger(availableNow=True).start()
    drain(q)
    got = sorted((r["seq"], r["message"], r["file_name"]) for r in spark.table("landed_rows").collect())
    assert got == [(s, m, "landing/d/a.jsonl") for s, m in rows]


def test_default_mode_fails_the_stream(spark, scratch):
    landing = f"{scratch}/in"
    write_landed(landing, "landing/a.jsonl", [(1, "[2024-01-01 09:30:39,835] ERROR ok"), (2, "no bracket")], 0)
    store = ParquetStore(spark, f"{scratch}/store")
    query = reduce_landing(spark, landing, store, f"{scratch}/checkpoint", NOW, on_malformed="fail")
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    assert not store.is_committed(0)


def _record_files(spark, folder, name, rows):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_record_stream_restart_and_redelivery(spark, scratch):
    import datetime as dt

    from tracefold.sources.broker import read_record_files
    from tracefold.streaming.reduce import reduce_records

    t0 = dt.datetime(2025, 6, 2, 9, 0, 0)
    recs = [(str(i).encode(), m.encode() if m is not None else None, "logs", 0, i, t0 + dt.timedelta(seconds=i), 0)
            for i, m in GOLDEN_MESSAGES]
    audit = [(b"x", b'{"audit": true}', "app-audit", 0, 0, t0, 0)]
    _record_files(spark, f"{scratch}/in", "b0", recs[:6] + audit)
    store = ParquetStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    drain(reduce_records(read_record_files(spark, f"{scratch}/in", 1), store, checkpoint, NOW, on_malformed="drop"))
    _record_files(spark, f"{scratch}/in", "b1", recs[4:])  # two records delivered again
    drain(reduce_records(read_record_files(spark, f"{scratch}/in", 1), store, checkpoint, NOW, on_malformed="drop"))
    assert sorted(r["batch_id"] for r in store.committed().collect()) == [0, 1]
    want = reduce.reduce_to_kv(messages.entries_of(
        golden_frame(spark).select(F.struct(F.col("seq").alias("offset"), F.lit("logs").alias("topic"),
                                            F.lit(0).alias("partition")).alias("seq"), "message"), "drop"))
    assert sorted(store.kv().collect()) == sorted(want.collect())


def test_append_windows_drop_rows_behind_the_watermark(spark, scratch):
    import datetime as dt

    from tracefold.sources.broker import read_record_files
    from tracefold.streaming.windows import record_window_counts

    t0 = dt.datetime(2025, 6, 2, 9, 0, 0)

    def rec(offset, seconds):
        return (None, b"[d] ERROR x", "logs", 0, offset, t0 + dt.timedelta(seconds=seconds), 0)

    # A batch drops rows against the watermark the previous batch ended with, so the late row comes third.
    _record_files(spark, f"{scratch}/in", "b0", [rec(0, 0), rec(1, 5000)])
    _record_files(spark, f"{scratch}/in", "b1", [rec(2, 9000)])
    _record_files(spark, f"{scratch}/in", "b2", [rec(3, 1), rec(4, 9500)])  # offset 3 is far behind the watermark
    query = record_window_counts(read_record_files(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/cp",
                                 NOW, watermark="10 minutes")
    drain(query)
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p["stateOperators"])
    assert dropped >= 1
    rows = spark.read.parquet(f"{scratch}/out").collect()
    counted = {(r["window_start"], r["count"]) for r in rows}
    # the first record's three windows are final with one entry each; the late record added nothing
    assert (t0 - dt.timedelta(seconds=20), 1) in counted and (t0, 1) in counted
    assert all(r["count"] == 1 for r in rows)


def test_stream_compacts_as_it_goes(spark, scratch):
    landing = f"{scratch}/in"
    for rank, (name, rows) in enumerate(FILES):
        write_landed(landing, name, rows, rank)
    store = ParquetStore(spark, f"{scratch}/store")
    drain(reduce_landing(spark, landing, store, f"{scratch}/checkpoint", NOW, compact_every=2))
    assert [run[:2] for run in store._runs()] == [(0, 1)]  # batches 0 and 1 folded; batch 2 read on top
    assert sorted(store.kv().collect()) == _want(spark)


class _FailsOnceBeforeMarker(ParquetStore):
    """A store whose first commit of batch 1 fails, as if the job died after writing the rows."""

    failed = False

    def commit(self, batch_id, generation=None):
        if batch_id == 1 and not _FailsOnceBeforeMarker.failed:
            _FailsOnceBeforeMarker.failed = True
            raise RuntimeError("made-up failure between the rows and the marker")
        super().commit(batch_id, generation)


def test_failure_before_the_marker_recovers_on_restart(spark, scratch):
    landing = f"{scratch}/in"
    for rank, (name, rows) in enumerate(FILES):
        write_landed(landing, name, rows, rank)
    checkpoint = f"{scratch}/checkpoint"
    flaky = _FailsOnceBeforeMarker(spark, f"{scratch}/store")
    query = reduce_landing(spark, landing, flaky, checkpoint, NOW)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    store = ParquetStore(spark, f"{scratch}/store")
    assert sorted(r["batch_id"] for r in store.committed().collect()) == [0]
    drain(reduce_landing(spark, landing, store, checkpoint, NOW))
    assert sorted(r["batch_id"] for r in store.committed().collect()) == [0, 1, 2]
    assert sorted(store.kv().collect()) == _want(spark)
