"""Intervals of the record offsets that were counted, and the counts. All records are made up for the tests."""

import random

from tracefold.operators import offsets
from tracefold.streaming import windows


def _plain(seen):
    """Runs without a gap, cut at the ends of blocks."""
    runs = []
    for topic, partition, offset in sorted(set(seen)):
        last = runs[-1] if runs else None
        if last and last[:2] == (topic, partition) and last[3] + 1 == offset and offset % (1 << offsets.BLOCK_BITS):
            runs[-1] = (*last[:3], offset)
        else:
            runs.append((topic, partition, offset, offset))
    return runs


def test_intervals_match_plain_python(spark):
    draw = random.Random(7)
    edge = 1 << offsets.BLOCK_BITS
    seen = [("a", 0, k) for k in range(edge - 300, edge + 300) if draw.random() < 0.9]
    seen += [("a", 1, k) for k in (0, 63, 64, 127, 128, 191, 5_000_000_000)] + [("b", 1, k) for k in range(200)]
    records = spark.createDataFrame(seen + seen[::3], "topic string, partition int, offset bigint")
    assert sorted(map(tuple, offsets.intervals(records).collect())) == _plain(seen)


def test_offsets_are_put_together_before_they_are_sorted(spark):
    records = spark.range(64_000).selectExpr("'a' AS topic", "0 AS partition", "id AS offset")
    assert offsets.held_words(records).count() == 1000


def test_window_counts_group_stored_counts_once(spark, tmp_path):
    table = windows.count_table(spark, str(tmp_path))
    for batch in range(2):
        table.add(spark.sql("SELECT TIMESTAMP '2025-06-02 00:00:10' AS slot, 7 AS fingerprint, 2L AS n"), batch)
    counted = windows.counted_windows(spark, str(tmp_path))
    assert [row["count"] for row in counted.collect()] == [4, 4, 4]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
