"""Properties: the split is reversible, and results ignore partitioning and batching (generated, made-up messages)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from golden import GOLDEN_MESSAGES, golden_frame
from landing_files import write_landed
from tracefold.files import drain, reduce_landing
from tracefold.operators import messages, reduce
from tracefold.plans.store import ParquetStore

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=15))
def test_split_is_reversible(spark, parts):
    msgs = [(i, f"{a}]{b}") for i, (a, b) in enumerate(parts)]
    df = spark.createDataFrame(msgs, "seq bigint, message string")
    rows = messages.split_messages(df, "drop").collect()
    by_seq = dict(msgs)
    assert len(rows) == len(msgs)
    for r in rows:
        assert r["date_key"] + "]" + r["body"] == by_seq[r["seq"]]
        assert "]" not in r["date_key"]


def test_result_ignores_partitioning(spark):
    base = golden_frame(spark)
    results = []
    for n in (1, 3, 7):
        entries = messages.entries_of(base.repartition(n), "drop")
        results.append(sorted(reduce.reduce_to_kv(entries).collect()))
    assert results[0] == results[1] == results[2]


def test_copies_change_nothing(spark):
    base = golden_frame(spark)
    doubled = base.unionByName(base).unionByName(base.limit(3))
    a = sorted(reduce.reduce_to_kv(messages.entries_of(base, "drop")).collect())
    b = sorted(reduce.reduce_to_kv(messages.entries_of(doubled, "drop")).collect())
    assert a == b


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=len(GOLDEN_MESSAGES) - 1), min_size=1, max_size=3, unique=True))
def test_stream_equals_batch_for_any_file_split(spark, cuts):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="tracefold-prop-")
    bounds = [0] + sorted(cuts) + [len(GOLDEN_MESSAGES)]
    for rank, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        write_landed(f"{scratch}/in", f"landing/f{rank:03d}.jsonl", GOLDEN_MESSAGES[lo:hi], rank)
    store = ParquetStore(spark, f"{scratch}/store")
    drain(reduce_landing(spark, f"{scratch}/in", store, f"{scratch}/checkpoint", {"availableNow": True}))
    want = sorted(reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop")).collect())
    assert sorted(store.kv().collect()) == want


def test_old_dates_are_accepted(spark, scratch):
    rows = [(1, "[1999-01-01 10:00:00,000] ERROR old"), (2, "[2030-01-01 10:00:00,000] ERROR future")]
    write_landed(f"{scratch}/in", "landing/a.jsonl", rows, 0)
    store = ParquetStore(spark, f"{scratch}/store")
    drain(reduce_landing(spark, f"{scratch}/in", store, f"{scratch}/checkpoint", {"availableNow": True}))
    keys = {r["key"] for r in store.kv().collect()}
    assert "log:[1999-01-01 10:00:00,000" in keys and "log:[2030-01-01 10:00:00,000" in keys
