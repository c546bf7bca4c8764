"""Jobs whose output is approximate or open, checked on the shared tables against brute force."""

import os

import pytest
import xxhash
from pyspark.sql import functions as F

import tracefold.jobs as jobs
import tracefold.sql as sql

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_xxhash64_fingerprints(spark, tables):
    rows = jobs.fingerprint_xxhash64(spark, tables).collect()
    assert rows
    for r in rows:
        want = xxhash.xxh64_intdigest(r["body"].encode("utf-8"), seed=42)
        assert r["fingerprint"] == (want - (1 << 64) if want >= (1 << 63) else want)


def test_preview_rows_come_from_the_input(spark, tables):
    shown = jobs.preview_batch(spark, tables).collect()
    records = jobs.table(spark, tables, "log_records")
    assert len(shown) == min(10, records.count())
    ids = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in records.collect()}
    for r in shown:
        assert ids[(r["topic"], r["partition"], r["offset"])] == (r["key"], r["value"])


def test_append_windows_are_final_counts(spark, tables):
    exact = {(r["window_start"], r["fingerprint"]): r["count"] for r in jobs.window_counts(spark, tables).collect()}
    emitted = jobs.window_counts_watermarked(spark, tables).collect()
    assert emitted
    for r in emitted:
        assert exact[(r["window_start"], r["fingerprint"])] == r["count"]


def test_late_messages_are_late(spark, tables):
    rows = jobs.late_messages(spark, tables).collect()
    assert all(r["delay_seconds"] >= 3600 for r in rows)
    assert all(r["record_time"] >= r["message_time"] for r in rows)


def test_near_duplicate_groups_cover_every_trace(spark, tables):
    groups = jobs.near_duplicate_trace_groups(spark, tables)
    counts = jobs.fingerprint_counts(spark, tables)
    assert groups.count() == counts.count()
    assert groups.select("group_id").distinct().count() <= counts.count()
    assert groups.filter(F.col("group_fingerprints") < 1).count() == 0


def test_delay_by_partition_against_brute_force(spark, tables):
    from pyspark.sql import functions as F

    from tracefold.operators import detect

    dated = jobs._dated_records(spark, tables)
    late = detect.late_messages(dated, min_delay_seconds=-10**9).select("topic", "partition", "delay_seconds").collect()
    exact = {}
    for r in late:
        exact.setdefault((r["topic"], r["partition"]), []).append(r["delay_seconds"])
    got = {(r["topic"], r["partition"]): r for r in jobs.delay_by_partition(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, delays in exact.items():
        row = got[key]
        delays.sort()
        n = len(delays)
        assert row["records"] == n and row["max_delay_s"] == delays[-1]
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            below = sum(1 for d in delays if d < row[col])
            at_most = sum(1 for d in delays if d <= row[col] + 1)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1
