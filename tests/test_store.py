"""The Parquet store: batch writes, replays, crashes, ownership and compaction, on made-up messages."""

import pytest

from golden import GOLDEN_MESSAGES, golden_frame
from tracefold.operators import messages, reduce
from tracefold.plans.store import ParquetStore, StoreOwnershipError


def _entries(spark, rows):
    return messages.entries_of(spark.createDataFrame(rows, "seq bigint, message string"), "drop")


def test_batches_resolve_to_the_batch_result(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    good = [r for r in GOLDEN_MESSAGES if r[1] is not None and "]" in r[1]]
    for n, chunk in enumerate([good[:2], good[2:4], good[4:]]):
        assert store.write_batch(_entries(spark, chunk), n)
    want = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert sorted(store.kv().collect()) == sorted(want.collect())


def test_batch_order_does_not_matter(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    good = [r for r in GOLDEN_MESSAGES if r[1] is not None and "]" in r[1]]
    store.write_batch(_entries(spark, good[6:]), 0)
    store.write_batch(_entries(spark, good[:6]), 1)
    want = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert sorted(store.kv().collect()) == sorted(want.collect())


def test_replayed_batch_is_skipped(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.write_batch(_entries(spark, GOLDEN_MESSAGES[:3]), 0)
    before = sorted(store.kv().collect())
    assert store.write_batch(_entries(spark, GOLDEN_MESSAGES[3:6]), 0) is False
    assert sorted(store.kv().collect()) == before


def test_uncommitted_batch_is_invisible(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.write_batch(_entries(spark, GOLDEN_MESSAGES[:1]), 0)
    before = sorted(store.kv().collect())
    # a crash after the rows of batch 1 were written, before its marker
    entries = _entries(spark, GOLDEN_MESSAGES[1:6])
    from tracefold.plans.store import entry_rows, resolve

    resolve(entry_rows(entries)).write.mode("overwrite").partitionBy("collection").parquet(f"{scratch}/store/rows/gen=0/batch_id=1")
    assert sorted(store.kv().collect()) == before
    assert store.write_batch(entries, 1)
    assert len(store.kv().collect()) > len(before)


def test_store_refuses_another_checkpoint(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.claim(f"{scratch}/checkpoint-a")
    store.claim(f"{scratch}/checkpoint-a")
    with pytest.raises(StoreOwnershipError):
        store.claim(f"{scratch}/checkpoint-b")


def test_compaction_keeps_the_result(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    good = [r for r in GOLDEN_MESSAGES if r[1] is not None and "]" in r[1]]
    for n in range(len(good)):
        store.write_batch(_entries(spark, good[n : n + 1]), n)
    before = sorted(store.kv().collect())
    assert store.compact() == 0
    assert sorted(store.kv().collect()) == before
    store.write_batch(_entries(spark, [(20, "[2024-01-01 09:30:39,835] ERROR later")]), len(good))
    after = dict(store.kv().collect())
    assert after["log:[2024-01-01 09:30:39,835"] == str(messages.entries_of(
        spark.createDataFrame([(20, "[x] ERROR later")], "seq bigint, message string"), "drop").first()["fingerprint"])
    assert store.compact() == 1
    assert dict(store.kv().collect()) == after


def test_one_pass_write_matches_entry_write(spark, scratch):
    a = ParquetStore(spark, f"{scratch}/a")
    b = ParquetStore(spark, f"{scratch}/b")
    msgs = golden_frame(spark)
    a.write_messages(msgs, 0)
    b.write_batch(messages.entries_of(msgs, "drop"), 0, quarantine=messages.quarantine_malformed(msgs))
    assert sorted(a.kv().collect()) == sorted(b.kv().collect())
    assert sorted(a.quarantined().collect()) == sorted(b.quarantined().collect())
    assert sorted((r["seq"], r["reason"]) for r in a.quarantined().collect()) == [(11, "no_bracket"), (12, "null")]


def test_fail_mode_write_fails(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    store = ParquetStore(spark, f"{scratch}/store")
    with pytest.raises(PySparkException):
        store.write_messages(golden_frame(spark), 0, on_malformed="fail")
    assert not store.is_committed(0)


def test_xxhash64_store(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.write_messages(golden_frame(spark), 0, algo="xxhash64")
    dic = store.dictionary()
    assert dict(dic.dtypes)["fingerprint"] == "bigint"
    assert dic.count() == 7  # the colliding 32-bit pair is two entries here


def test_dictionary_churn_counts_body_changes(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    # made-up messages: "Aa" and "BB" share a fingerprint, so batch 1 replaces batch 0's body
    store.write_messages(spark.createDataFrame([(1, "[a] Aa"), (2, "[b] x")], "seq bigint, message string"), 0)
    store.write_messages(spark.createDataFrame([(3, "[c] BB"), (4, "[d] x")], "seq bigint, message string"), 1)
    store.write_messages(spark.createDataFrame([(5, "[e] BB")], "seq bigint, message string"), 2)
    churn = {r["fingerprint"]: (r["batches"], r["body_changes"]) for r in store.dictionary_churn().collect()}
    fp = {r["body"]: r["fingerprint"] for r in store.dictionary().collect()}
    assert churn[fp[" BB"]] == (3, 1)
    assert churn[fp[" x"]] == (2, 0)


def test_compaction_is_idempotent(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.write_messages(golden_frame(spark), 0)
    assert store.compact() == 0
    assert store.compact() == 0  # nothing new: the same base
    assert [run[:2] for run in store._runs()] == [(0, 0)]


def test_reads_list_only_the_current_generation(spark, scratch):
    import os

    store = ParquetStore(spark, f"{scratch}/store")
    good = [r for r in GOLDEN_MESSAGES if r[1] is not None and "]" in r[1]]
    for n in range(4):
        store.write_batch(_entries(spark, good[n : n + 1]), n)
    store.compact()
    for n in range(4, len(good)):
        store.write_batch(_entries(spark, good[n : n + 1]), n)
    assert sorted(os.listdir(f"{scratch}/store/rows")) == ["gen=0", "gen=1"]
    assert store._generation() == 1
    assert store.is_committed(2)  # folded into the base
    assert store.write_batch(_entries(spark, good[:1]), 2) is False
    want = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert sorted(store.kv().collect()) == sorted(want.collect())
    assert sorted(r["batch_id"] for r in store.committed().collect()) == list(range(len(good)))


def test_a_fold_leaves_older_runs_alone_until_a_level_is_full(spark, scratch):
    import os

    store = ParquetStore(spark, f"{scratch}/store")
    files = lambda: {os.path.join(d, name) for d, _, names in os.walk(f"{scratch}/store/base") for name in names}
    good = [r for r in GOLDEN_MESSAGES if r[1] is not None and "]" in r[1]]
    for n in range(5):
        old = files()
        store.write_batch(_entries(spark, good[n : n + 1] if n < 4 else good[4:]), n)
        store.compact()
        assert old <= files()
        assert len(store._runs()) == (1, 2, 3, 1, 2)[n]  # the fourth fold merges the three before it
    want = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert sorted(store.kv().collect()) == sorted(want.collect())


def test_a_compacted_store_is_read_without_a_shuffle(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    store.write_batch(_entries(spark, [(1, "[a] x"), (2, "[a] y"), (3, "[b] x")]), 0)
    store.write_batch(_entries(spark, [(4, "[b] y"), (5, "[c] y"), (5, "[c] y")]), 1)
    before = sorted(store.kv().collect())
    store.compact()
    assert sorted(store.kv().collect()) == before and len(before) == 5
    assert "Exchange" not in store.kv()._jdf.queryExecution().executedPlan().toString()
    store.write_batch(_entries(spark, [(6, "[a] x")]), 2)  # now a key can have two rows
    found = dict(store.kv().collect())
    assert len(found) == 5 and found[f"hashes:{found['log:[a']}"] == " x"
