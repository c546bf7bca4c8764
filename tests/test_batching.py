"""Record streams give the same result however records fall into batches. All records are made up for the tests."""

import datetime as dt
import functools
import random

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_MESSAGES, golden_frame
from landing_files import write_landed
from tracefold.files import drain
from tracefold.operators import messages, reduce, snapshot, trace_stats, windows
from tracefold.plans.store import ParquetStore
from tracefold.sources import broker, kv
from tracefold.streaming import alerts, live
from tracefold.streaming import reduce as stream_reduce
from tracefold.streaming import windows as streams

NOW = {"availableNow": True}
BATCHES = [1, 6, 20]


@pytest.fixture(scope="module")
def record_folders(spark, tmp_path_factory):
    """The same records in 1, 6 and 20 files, days out of order, some delivered twice in different files."""
    rng = random.Random(11)
    begin = dt.datetime(2025, 6, 2)
    rows = []
    for offset in range(400):
        time = begin + dt.timedelta(seconds=rng.randrange(10 * 86_400) if offset % 3 else offset)
        text = f"[2025-06-02 01:00:{rng.randrange(30):02d},000] ERROR made.Up: {rng.randrange(25)}\n"
        rows.append((str(offset).encode(), text.encode(), ("logs", "logs-retry")[offset % 2], offset % 3, offset // 5, time, 0))
    rows = list({row[2:5]: row for row in rows}.values())
    rows += rows[::7]
    folders = {}
    for count in BATCHES:
        folders[count] = str(tmp_path_factory.mktemp(f"records-{count}"))
        for number in range(count):
            part = spark.createDataFrame(rows[number::count], broker.RECORD_SCHEMA)
            part.coalesce(1).write.parquet(f"{folders[count]}/part-{number:02d}")
    return folders


def _sorted(frame):
    return sorted(map(tuple, frame.collect()))


STATISTICS = {
    "messages": (streams.record_messages, lambda s, out: streams.message_table(s, out).read()),
    "window counts": (streams.record_counts, streams.counted_windows),
    "distinct traces": (streams.record_counts, lambda s, out: windows.window_distinct_fingerprints(streams.counted_windows(s, out))),
    "estimated traces": (streams.record_sketches, lambda s, out: windows.estimate_window_sketches(streams.sketch_table(s, out).read())),
    "new traces": (streams.record_first_times, lambda s, out: trace_stats.new_fingerprints_per_day(streams.first_time_table(s, out).read())),
    "incidents": (functools.partial(alerts.record_incidents, send=lambda records: None), lambda s, out: alerts.incident_table(s, out).read()),
}


@pytest.mark.parametrize("name", STATISTICS)
def test_statistics_do_not_depend_on_batches(spark, record_folders, scratch, name):
    start, read = STATISTICS[name]
    results = []
    for count, folder in record_folders.items():
        out = f"{scratch}/{count}"
        drain(start(broker.read_record_files(spark, folder, 1), f"{out}/rows", f"{out}/checkpoint", trigger=NOW))
        results.append(_sorted(read(spark, f"{out}/rows")))
    assert results[0] and results[0] == results[1] == results[2]


def test_key_value_store_equals_the_tables_over_many_batches(spark, record_folders, scratch):
    records = functools.partial(broker.read_record_files, spark, record_folders[20], 1)
    live_store = kv.FolderStore(spark, f"{scratch}/kv")
    live_store.upsert(spark.createDataFrame([("session:1", "kept"), ("log:[2025-06-02 01:00:01,000", "replaced")], "key string, value string"))
    drain(live.reduce_records_to_kv(records(), live_store, f"{scratch}/kv-checkpoint", NOW, on_malformed="drop"))
    store = ParquetStore(spark, f"{scratch}/store")
    drain(stream_reduce.reduce_records(records(), store, f"{scratch}/checkpoint", NOW, on_malformed="drop", compact_every=3))
    assert _sorted(live_store.read()) == sorted([*_sorted(store.kv()), ("session:1", "kept")])
    assert store._runs() and store._runs()[0].upto_batch == 17  # folded while the stream ran
    assert _sorted(snapshot.timeline_report(live_store.read())) == _sorted(snapshot.timeline_report(store.kv()))


def test_live_reduction_goes_on_after_a_stop(spark, scratch):
    """Older messages that come after a restart do not replace newer ones."""
    store = kv.FolderStore(spark, f"{scratch}/kv")
    for offset, text in ((9, "[a] new"), (3, "[a] old"), (4, "no bracket")):
        row = [(None, text.encode(), "logs", 0, offset, dt.datetime(2025, 6, 2), 0)]
        spark.createDataFrame(row, broker.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/records")
        records = broker.read_record_files(spark, f"{scratch}/records")
        drain(live.reduce_records_to_kv(records, store, f"{scratch}/checkpoint", NOW, on_malformed="drop"))
        drain(live.inspect_records(records, f"{scratch}/inspected", f"{scratch}/inspected-checkpoint", NOW))
    found = dict(store.read().collect())
    assert found[f"hashes:{found['log:[a']}"] == " new" and len(found) == 3
    quarantined = spark.read.parquet(f"{scratch}/inspected/quarantine")
    assert [row["message"] for row in quarantined.collect()] == ["no bracket"]
    assert spark.read.parquet(f"{scratch}/inspected/preview").count() == 3


def test_service_reduces_what_lands_until_it_is_stopped(spark, scratch):
    from tracefold.__main__ import reduce_command, start_reduction

    write_landed(f"{scratch}/landing", "a.jsonl", GOLDEN_MESSAGES[:5], 0)
    args = reduce_command([f"{scratch}/state", "--landing", f"{scratch}/landing", "--every", "1 second", "--fold-every", "2"])
    query = start_reduction(spark, args)
    query.processAllAvailable()
    write_landed(f"{scratch}/landing", "b.jsonl", GOLDEN_MESSAGES[5:], 1)
    query.processAllAvailable()
    query.stop()
    want = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert _sorted(ParquetStore(spark, f"{scratch}/state/store").kv()) == _sorted(want)


def test_topics_need_servers():
    from tracefold.__main__ import reduce_command

    with pytest.raises(SystemExit):
        reduce_command(["state", "--topics", "logs"])


def test_ratio_of_no_messages_is_null(spark):
    from tracefold.operators import audits

    entries = messages.entries_of(golden_frame(spark).where(F.lit(False)), "drop")
    assert [tuple(row) for row in audits.reduction_ratio(entries).collect()] == [(0, 0, None)]
