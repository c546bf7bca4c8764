"""Folded tables, offsets, outbox, edits and the layout of runs, on made-up rows and the shared tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tracefold import upkeep_jobs as upkeep
from tracefold.operators import delta, incidents, offsets
from tracefold.plans.folded import FoldedTable
from tracefold.plans.store import ParquetStore
from tracefold.streaming.outbox import Outbox


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_table_of_many_batches_stays_in_a_few_folders(spark, scratch):
    add_up = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = FoldedTable(spark, f"{scratch}/table", "k bigint, n bigint", add_up)
    for batch in range(40):
        assert table.add(spark.range(batch % 3 + 1).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("n")), batch)
    again = FoldedTable(spark, f"{scratch}/table", "k bigint, n bigint", add_up)
    assert not again.add(spark.range(1).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("n")), 39)
    assert _rows(again.read()) == [(0, 40), (1, 26), (2, 13)]
    assert len(again._runs(39)) <= 9
    assert len(os.listdir(f"{scratch}/table/runs")) < 25  # merged runs are deleted


def test_offsets_are_kept_as_intervals(spark):
    rng = random.Random(1)
    seen, wanted = spark.createDataFrame([], offsets.SCHEMA), set()
    for _ in range(4):
        batch = [("t", rng.randrange(2), (1 << offsets.BLOCK_BITS) - 20 + rng.randrange(40)) for _ in range(30)]
        records = spark.createDataFrame(batch, "topic string, partition int, offset bigint")
        assert {tuple(row) for row in offsets.unseen(records, seen).collect()} == set(batch) - wanted
        assert offsets.unseen(records, seen).count() == len(set(batch) - wanted)
        wanted |= set(batch)
        seen = offsets.merged(seen.unionByName(offsets.intervals(records)))
    found = seen.collect()
    assert {(row["topic"], row["partition"], k) for row in found for k in range(row["first"], row["last"] + 1)} == wanted
    assert len(found) == sum((topic, part, k - 1) not in wanted for topic, part, k in wanted)


def test_no_record_is_lost_between_storing_and_sending(spark, scratch):
    sent = []

    def failing(records):
        raise ConnectionError("made up: the broker is away")

    first = Outbox(spark, scratch, failing)
    first.put(spark.createDataFrame([("1", "a")], "key string, value string"), 0)
    with pytest.raises(ConnectionError):
        first.flush(0)
    after = Outbox(spark, scratch, lambda records: sent.extend(_rows(records)))
    after.put(spark.createDataFrame([("2", "b")], "key string, value string"), 1)
    after.put(spark.createDataFrame([("3", "not committed")], "key string, value string"), 2)
    after.flush(1)
    after.flush(1)
    assert sent == [("1", "a"), ("2", "b")]


def test_records_of_one_partition_are_looked_up_by_many_tasks(spark):
    records = spark.range(40).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.shiftleft("id", offsets.BLOCK_BITS).alias("offset"))
    seen = spark.createDataFrame([("t", 0, 0, 3 << offsets.BLOCK_BITS)], offsets.SCHEMA)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = offsets.unseen(records, seen, once=False).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 36 and len({row["task"] for row in found}) > 1


def test_incidents_count_copies_once(spark):
    time = dt.datetime(2025, 6, 2)
    entries = spark.createDataFrame([(1, time, 5, "t", 0, "[d", " a")] * 3 + [(1, time, 6, "t", 0, "[d", " b")],
                                    "fingerprint int, ts timestamp, offset bigint, topic string, partition int, date_key string, body string")
    assert [(row["entries"], row["message"]) for row in incidents.joined(incidents.incidents(entries)).collect()] == [(2, "[d] a")]


def test_incidents_join_whatever_comes_between(spark):
    minute = lambda k: dt.datetime(2025, 6, 2) + dt.timedelta(minutes=k)
    rows = [(1, minute(k), k, "t", 0, "[d", f" {k}") for k in (0, 30, 60, 91, 121, 200)]
    entries = spark.createDataFrame(rows, "fingerprint int, ts timestamp, offset bigint, topic string, partition int, date_key string, body string")
    found = incidents.joined(incidents.incidents(entries)).orderBy("begin").collect()
    assert [(row["entries"], row["message"]) for row in found] == [(3, "[d] 0"), (2, "[d] 91"), (1, "[d] 200")]
    late = incidents.joined(incidents.incidents(entries.where("offset <> 30")))
    assert late.count() == 4 and incidents.apart(late, incidents.joined(incidents.incidents(entries))).count() == 0


def test_a_stretch_that_begins_without_a_position_is_left_out(spark):
    time = dt.datetime(2025, 6, 2)
    rows = [(1, time, None, "t", 0, "[d", " a"), (1, time, 4, "t", 0, "[d", " b"), (1, time + dt.timedelta(minutes=31), 5, "t", 0, "[d", " c"),
            (2, time, 6, "t", None, "[d", " d"), (3, None, 7, "t", 0, "[d", " e")]
    entries = spark.createDataFrame(rows, "fingerprint int, ts timestamp, offset bigint, topic string, partition int, date_key string, body string")
    assert [(row["entries"], row["message"]) for row in incidents.incidents(entries).collect()] == [(1, "[d] c")]


def test_incidents_are_told_apart_without_their_texts(spark, scratch):
    begin = F.struct(F.timestamp_seconds(F.col("id") * 1000).alias("ts"), F.col("id").alias("offset"), F.lit("t").alias("topic"), F.lit(0).alias("partition"))
    parts = spark.range(100).select((F.col("id") % 2).cast("int").alias("fingerprint"), begin.alias("begin"), F.timestamp_seconds(F.col("id") * 1000 + F.col("id") % 5 * 100).alias("ended"),
                                    F.lit(2).cast("bigint").alias("entries"), F.col("id").cast("string").alias("message"))
    table = FoldedTable(spark, f"{scratch}/table", incidents.SCHEMA, incidents.joined)
    stored = []
    table.add(parts, 0, stored=lambda rows: stored.append((rows.count(), table.version())))
    assert stored == [(100, -1)]  # before the table counts them
    whole, times = table.read(), table.read("fingerprint", "begin", "ended", "entries")
    assert whole.agg(F.sum("entries")).first()[0] == 200 and whole.where("message <> begin.offset").count() == 0
    assert _rows(whole.drop("message")) == _rows(times) and _rows_scanned(times) == 100
    assert "Join" not in times._jdf.queryExecution().executedPlan().toString()


BODIES = ["", "one line", "one line\n", "head 1\n\tat a(A:1)\n", "head 2\n\tat a(A:1)\n", "head 2\n\tat a(A:2)\n", "head 3\n\tat a(A:2)\n", "head 3\n\tat a(A:22)\n\n", "é\r\n\tat a(A:1)\n", "\n", "a\n"]


def test_bodies_are_stored_as_edits_and_restored(spark):
    stored = delta.shrink(spark.createDataFrame([(body,) for body in BODIES * 2], "body string"))
    assert sorted(row["body"] for row in delta.restore(stored).collect()) == sorted(BODIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edits_store_no_more_than_the_first_line(spark, data_root, folder):
    groups = {}
    for row in upkeep.delta_dictionary(spark, os.path.join(data_root, folder)).collect():
        assert row["stored_bytes"] <= row["body_bytes"] == len(row["body"].encode())
        head, cut, rest = row["body"].partition("\n")
        if cut:
            groups.setdefault(rest, []).append(row["stored_bytes"] > len((head + cut).encode()))
    assert groups and max(map(sum, groups.values())) <= 1


def _rows_scanned(frame):
    """Rows that the Parquet scans of an executed DataFrame gave out."""
    frame.collect()
    plans, total = [frame._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif plan.getClass().getSimpleName().endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif plan.getClass().getSimpleName() == "FileSourceScanExec":
            total += plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        plans += [children.apply(k) for k in range(children.size())]
    return total


def test_lookups_and_day_reports_read_a_part_of_the_store(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    day = (F.col("id") % 20 + 1).cast("string")
    date = F.concat(F.lit("[2025-06-"), F.lpad(day, 2, "0"), F.lit(" 01:00:00,"), F.lpad(F.col("id").cast("string"), 6, "0"))
    messages = spark.range(20_000).select(F.col("id").alias("seq"), F.concat(date, F.lit("] ERROR "), F.col("id").cast("string")).alias("message"))
    store.write_messages(messages, 0)
    store.compact()
    all_rows = _rows_scanned(store.kv())
    assert all_rows >= 40_000
    one_day = store.occurrences(day=dt.date(2025, 6, 3))
    assert one_day.count() == 1000 and _rows_scanned(store.occurrences(day=dt.date(2025, 6, 3))) == 1000
    assert store.last_day() == dt.date(2025, 6, 20)
    keys = ["[2025-06-03 01:00:00,000002", "[2025-06-04 01:00:00,000003", "[never"]
    found = store.lookup(date_keys=keys)
    assert sorted(row["key"] for row in found.collect()) == [f"log:{key}" for key in keys[:2]]
    assert _rows_scanned(store.lookup(date_keys=keys)) < all_rows / 4
