"""A store that starts from a snapshot takes every message of a stream that goes on from there. All messages are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tracefold.functions.fingerprint import java_string_hash
from tracefold.plans.store import ParquetStore
from tracefold.sources.broker import RECORD_SCHEMA, read_record_files
from tracefold.streaming.reduce import reduce_records

NOW = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def _land(spark, folder, offset, *messages):
    records = [(b"1", text.encode(), "logs", 0, offset + k, NOW, 0) for k, text in enumerate(messages)]
    spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _hash(spark, text):
    return str(spark.range(1).select(java_string_hash(F.lit(text))).first()[0])


def test_stream_on_a_seeded_store_keeps_every_message(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    old, new = _hash(spark, " ERROR old\n"), _hash(spark, " ERROR new\n")
    snapshot = [("log:[a", old), ("log:[b", old), (f"hashes:{old}", " ERROR old\n"), ("hashes:7", "stale"), ("log:[c", "007"), ("session:1", "x"), ("log:[d", None)]
    kv = spark.createDataFrame(snapshot, "key string, value string")
    assert store.load_snapshot(kv) == 3
    for turn, text in enumerate(["[b] ERROR new\n", "[e] ERROR new\n"]):
        _land(spark, f"{scratch}/records", turn, text)
        records = read_record_files(spark, f"{scratch}/records")
        reduce_records(records, store, f"{scratch}/checkpoint", DRAIN, compact_every=2).awaitTermination()
    wanted = {"log:[a": old, "log:[b": new, "log:[e": new, f"hashes:{old}": " ERROR old\n", f"hashes:{new}": " ERROR new\n", "hashes:7": "stale"}
    assert dict(store.kv().collect()) == wanted
    store.load_snapshot(kv)
    assert dict(store.kv().collect()) == wanted


def test_later_snapshot_replaces_an_earlier_one(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    for value in ("first", "second"):
        store.load_snapshot(spark.createDataFrame([("hashes:1", value)], "key string, value string"))
    assert dict(store.kv().collect()) == {"hashes:1": "second"}


def test_expired_keys_leave_the_store_and_later_folds(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    line = "[2025-06-{:02d} 01:00:00,000] ERROR {}\n"
    rows = [(1, line.format(1, "old")), (2, line.format(2, "both")), (3, line.format(9, "both")), (4, "[no date] ERROR odd\n")]
    frame = lambda rows: spark.createDataFrame(rows, "seq bigint, message string")
    store.load_snapshot(spark.createDataFrame([("log:[2025-05-01 01:00:00,000", "5"), ("hashes:5", "loaded"), ("hashes:6", "never used")], "key string, value string"))
    store.write_messages(frame(rows), 0)
    before = dict(store.kv().collect())
    store.expire(dt.date(2025, 6, 5))
    left = {key: value for key, value in before.items() if "2025-05-01" not in key and "06-01" not in key and "06-02" not in key and "old" not in value and value != "loaded"}
    assert dict(store.kv().collect()) == left and len(left) == 5
    store.compact()
    assert dict(store.kv().collect()) == left
    folded = spark.read.parquet(f"{scratch}/store/base/v=0")
    assert folded.count() == 4  # the old rows are not copied
    store.expire(dt.date(2025, 6, 5))
    store.write_messages(frame([(5, rows[0][1])]), 1)  # the old error comes back
    assert dict(store.kv().collect()) == left | {key: value for key, value in before.items() if "06-01" in key or "old" in value}
