import datetime as dt

from pyspark.sql import functions as F

from tracefold.functions.dates import format_12h, parse_lenient_12h, parse_strict_24h


def _parse(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r["ts"] for r in df.select(fn(F.col("t")).alias("ts")).collect()]


def test_lenient_rules(spark):
    texts = [
        "2024-01-01 12:05:00,000",  # hour 12 reads as 0
        "2024-01-01 13:05:00,000",  # hour 13 is 1 PM
        "2025-02-30 01:00:00,000",  # 30 February rolls to 2 March
        "2025-6-3 9:5:7,5",  # short fields; ',5' is 5 ms
        "2025-06-08 23:06:00,000-76",  # trailing text ignored
        "junk",
        "log:2025-06-08 01:00:00,000",  # prefix not removed, so no parse
        "",
    ]
    got = _parse(spark, texts, parse_lenient_12h)
    assert got[0] == dt.datetime(2024, 1, 1, 0, 5)
    assert got[1] == dt.datetime(2024, 1, 1, 13, 5)
    assert got[2] == dt.datetime(2025, 3, 2, 1, 0)
    assert got[3] == dt.datetime(2025, 6, 3, 9, 5, 7, 5000)
    assert got[4] == dt.datetime(2025, 6, 8, 23, 6)
    assert got[5:] == [None, None, None]


def test_canonical_keys_format_back(spark):
    texts = ["2025-06-02 09:30:39,835", "2025-06-02 12:00:00,001", "2025-12-31 11:59:59,999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    back = [r["d"] for r in df.select(format_12h(parse_lenient_12h(F.col("t"))).alias("d")).collect()]
    assert back == texts


def test_strict_24h(spark):
    texts = ["2025-06-02 21:30:39,835", "2025-6-2 21:30:39,835", "2025-06-02 24:00:00,000", "2025-02-30 01:00:00,000",
             "2025-06-02 21:30:39,835x", "2025-06-02 21:30:39,8"]
    got = _parse(spark, texts, parse_strict_24h)
    assert got[0] == dt.datetime(2025, 6, 2, 21, 30, 39, 835000)
    assert got[1:] == [None] * 5


def _lenient_py(y, mo, d, h, mi, s, ms):
    """Java-style lenient reading in plain Python: fields add up from 1 January, hour 12 is 0."""
    months = mo - 1
    first = dt.datetime(y + months // 12, months % 12 + 1, 1)
    hour = 0 if h == 12 else h
    return first + dt.timedelta(days=d - 1, hours=hour, minutes=mi, seconds=s, milliseconds=ms)


def test_lenient_matches_plain_python_rollover(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    fields = st.tuples(
        st.integers(1000, 8000), st.integers(0, 150), st.integers(0, 400), st.integers(0, 99),
        st.integers(0, 999), st.integers(0, 999), st.integers(0, 9999),
    )

    @settings(max_examples=20, deadline=None)
    @given(st.lists(fields, min_size=1, max_size=25))
    def check(rows):
        texts = [f"{y}-{mo}-{d} {h}:{mi}:{s},{ms}" for y, mo, d, h, mi, s, ms in rows]
        got = _parse(spark, texts, parse_lenient_12h)
        assert got == [_lenient_py(*r) for r in rows]

    check()
