import pytest
from pyspark.errors import PySparkException

from golden import GOLDEN_DICTIONARY, GOLDEN_TIMELINE, golden_frame
from tracefold.operators import messages, reduce, snapshot


def test_split_law_and_drop(spark):
    msgs = golden_frame(spark)
    split = messages.split_messages(msgs, on_malformed="drop")
    rows = {r["seq"]: r for r in split.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13]
    for seq, message in [(r[0], r[1]) for r in msgs.collect() if r[0] in rows]:
        assert rows[seq]["date_key"] + "]" + rows[seq]["body"] == message
    assert rows[6]["body"] == " ERROR a[0] b"
    assert rows[9]["date_key"] == "2024-01-01 11:00:00,000"
    assert rows[10]["body"] == ""


def test_default_mode_fails_on_malformed(spark):
    split = messages.split_messages(golden_frame(spark))
    with pytest.raises(PySparkException):
        split.collect()


def test_quarantine_reasons(spark):
    bad = messages.quarantine_malformed(golden_frame(spark))
    assert sorted((r["seq"], r["reason"]) for r in bad.collect()) == [(11, "no_bracket"), (12, "null")]


def test_dictionary_and_occurrences(spark):
    entries = messages.entries_of(golden_frame(spark), "drop")
    dictionary = {r["fingerprint"]: r["body"] for r in reduce.build_dictionary(entries).collect()}
    assert dictionary == GOLDEN_DICTIONARY
    occ = reduce.build_occurrences(entries)
    assert occ.count() == 10
    kept = {r["date_key"]: r["fingerprint"] for r in occ.collect()}
    assert kept["[2024-01-01 09:30:40,000"] == 425237059


def test_single_pass_store_equals_two_tables(spark):
    entries = messages.entries_of(golden_frame(spark), "drop")
    two = reduce.to_kv(reduce.build_occurrences(entries), reduce.build_dictionary(entries))
    one = reduce.reduce_to_kv(entries)
    assert sorted(two.collect()) == sorted(one.collect())


def test_timeline_report_order(spark):
    kv = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    lines = [r["line"] for r in snapshot.timeline_report(kv).collect()]
    assert lines[0] == GOLDEN_TIMELINE[0]
    assert lines[-1] == GOLDEN_TIMELINE[-1]
    assert sorted(lines) == sorted(GOLDEN_TIMELINE)


def test_collections_by_name(spark):
    kv = reduce.reduce_to_kv(messages.entries_of(golden_frame(spark), "drop"))
    assert snapshot.select_collection(kv, "LOG").count() == 10
    assert snapshot.select_collection(kv, "Hashes").count() == 6
    assert snapshot.select_collection(kv, "other").count() == 0


def test_restore_messages_law(spark):
    entries = messages.entries_of(golden_frame(spark), "drop")
    restored = reduce.restore_messages(reduce.build_occurrences(entries), reduce.build_dictionary(entries))
    originals = {r["seq"]: r["message"] for r in golden_frame(spark).collect()}
    by_key = {r["date_key"]: r["message"] for r in restored.collect()}
    assert by_key["[2024-01-01 09:30:39,835"] == originals[1]
    assert by_key["[2024-01-01 12:05:00,000"] == originals[6]
    # overwritten body: the occurrence of seq 4 now restores the body of seq 5
    assert by_key["[2024-01-01 10:00:00,000"] == "[2024-01-01 10:00:00,000] ERROR BB"


def test_render_round_trip(spark):
    import datetime as dt

    errors = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 5, 7, 89000), "x\r\n\tat a.B(C.java:1)\n"), (2, None, "y"), (3, dt.datetime(2024, 1, 1, 13, 0), None)],
        "error_id bigint, raised_at timestamp, trace string",
    )
    rendered = messages.render_messages(errors).collect()
    assert [r["message"] for r in rendered] == ["[2024-01-01 12:05:07,089] ERROR x\r\n\tat a.B(C.java:1)\n"]
    rendered24 = messages.render_messages(errors, clock=24).collect()
    assert rendered24[0]["message"].startswith("[2024-01-01 00:05:07,089] ")
    split = messages.split_messages(spark.createDataFrame(rendered), "drop").collect()
    assert split[0]["body"] == " ERROR x\r\n\tat a.B(C.java:1)\n"
    assert messages.count_unrenderable(errors).first()["skipped"] == 2


def test_timeline_on_a_24_hour_store(spark):
    msgs = spark.createDataFrame(
        [(1, "[2024-01-01 21:30:00,000] ERROR late"), (2, "[2024-01-01 09:30:00,000] ERROR early")],
        "seq bigint, message string",
    )
    kv = reduce.reduce_to_kv(messages.entries_of(msgs, "drop"))
    lines = [r["line"] for r in snapshot.timeline_report(kv, clock=24).collect()]
    fps = {r["body"]: r["fingerprint"] for r in messages.entries_of(msgs, "drop").collect()}
    assert lines == [f"[2024-01-01 09:30:00,000] {fps[' ERROR early']}", f"[2024-01-01 21:30:00,000] {fps[' ERROR late']}"]
    assert snapshot.timeline_misses(kv, clock=24).count() == 0


def test_render_with_the_current_time(spark):
    errors = spark.createDataFrame([(1, "x")], "error_id bigint, trace string")
    msg = messages.render_messages(errors, ts=None).first()["message"]
    assert msg.startswith("[20") and msg.endswith("] ERROR x")


def test_fail_mode_survives_column_pruning(spark):
    split = messages.split_messages(golden_frame(spark))
    with pytest.raises(PySparkException):
        split.select("body").collect()
    with pytest.raises(PySparkException):
        split.select("seq").count()
