"""Approximate operators against brute force on made-up rows the test builds, hot keys included."""

import datetime as dt
import random


from tracefold.operators import detect, trace_stats, windows


def _skewed_entries(spark, n=20000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 0.34:
            fp = 1  # one trace holds a third of all rows
        elif r < 0.44:
            fp = 2
        elif r < 0.47:
            fp = 3
        else:
            fp = rng.randint(10, 100_000)
        rows.append((i, fp))
    return spark.createDataFrame(rows, "seq bigint, fingerprint int").repartition(8), rows


def test_approx_top_traces_bounds(spark):
    df, rows = _skewed_entries(spark)
    n = len(rows)
    exact = {}
    for _, fp in rows:
        exact[fp] = exact.get(fp, 0) + 1
    got = {r["fingerprint"]: r["est_count"] for r in detect.approx_top_traces(df).collect()}
    for fp, c in exact.items():
        if c >= 0.01 * n:
            assert fp in got
        if c < 0.005 * n:
            assert fp not in got
    for fp, est in got.items():
        assert abs(est - exact[fp]) <= 0.001 * n


def test_approx_distinct_windows(spark):
    base = dt.datetime(2025, 6, 2, 0, 0, 0)
    rows = []
    # window 0..30s: 7 distinct traces; a later span: 3000 distinct traces
    for i in range(7):
        rows.append((i, base + dt.timedelta(seconds=i), 100 + i))
    for i in range(6000):
        rows.append((1000 + i, base + dt.timedelta(seconds=300 + (i % 25)), i % 3000))
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, fingerprint int")
    approx = {r["window_start"]: r["approx_fingerprints"] for r in windows.approx_distinct_per_window(df).collect()}
    exact = {r["window_start"]: r["fingerprints"] for r in windows.window_distinct_fingerprints(windows.window_counts(df)).collect()}
    assert approx.keys() == exact.keys()
    for start, true in exact.items():
        if true <= 10:
            assert approx[start] == true
        assert abs(approx[start] - true) <= 0.2 * true


def test_size_quantiles_rank_error(spark):
    rng = random.Random(3)
    sizes = [rng.randint(0, 5000) for _ in range(5000)] + [100_000]
    entries = spark.createDataFrame([(i, "x" * s) for i, s in enumerate(sizes)], "seq bigint, body string")
    got = {r["q"]: r["size_bytes"] for r in trace_stats.trace_size_quantiles(entries).collect()}
    ordered = sorted(sizes)
    n = len(ordered)
    assert got[1.0] == max(sizes)
    for q in (0.5, 0.9, 0.99):
        rank = sum(1 for s in ordered if s <= got[q])
        assert abs(rank - q * n) <= 0.01 * n
