"""Detectors on rows the test builds; the traces and records are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tracefold.operators import detect


def test_late_messages(spark):
    t0 = dt.datetime(2025, 6, 3, 14, 0, 0)
    rows = [
        ("logs", 0, 1, "[2025-06-03 02:00:00,000] ERROR on time", t0 + dt.timedelta(seconds=2)),  # 14:00 printed as 02
        ("logs", 0, 2, "[2025-06-03 09:00:00,000] ERROR late", t0),  # five hours late
        ("logs", 0, 3, "[junk] ERROR unparsed", t0),
        ("logs", 0, 4, None, t0),
        ("logs", 0, 5, "[2025-06-03 13:00:00,000] ERROR half a day", t0 + dt.timedelta(seconds=41_400)),  # 12.5 hours later
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, message string, ts timestamp")
    date_key = F.substring_index("message", "]", 1)
    df = df.filter(F.col("message").isNotNull()).select(
        "topic", "partition", "offset", date_key.alias("date_key"), detect.message_time(date_key).alias("message_time"), "ts")
    late = detect.late_messages(df).collect()
    assert sorted((r["offset"], r["delay_seconds"]) for r in late) == [(2, 5 * 3600), (5, 45_000)]


def test_near_duplicate_groups(spark):
    bodies = [
        " ERROR java.lang.NumberFormatException: For input string: \"a\"\n\tat x.Y.z(Y.java:10)\n",
        " ERROR java.lang.NumberFormatException: For input string: \"b\"\r\n\tat x.Y.z(Y.java:12)\r\n",
        " ERROR java.io.FileNotFoundException: f.txt\n\tat x.Y.z(Y.java:10)\nCaused by: java.io.IOException: disk\n",
    ]
    df = spark.createDataFrame([(i, b, i + 100) for i, b in enumerate(bodies)], "seq bigint, body string, fingerprint int")
    groups = {r["fingerprint"]: r for r in detect.near_duplicate_groups(df).collect()}
    assert groups[100]["group_id"] == groups[101]["group_id"] != groups[102]["group_id"]
    assert groups[100]["group_fingerprints"] == 2
    assert groups[100]["exception"] == "java.lang.NumberFormatException"


def test_error_spikes(spark):
    base = dt.datetime(2025, 6, 2, 0, 0, 0)
    rows = []
    seq = 0
    for hour in range(30):  # one entry per hour for a day and more
        rows.append((seq, base + dt.timedelta(hours=hour), 7))
        seq += 1
    for i in range(40):  # then forty in ten minutes
        rows.append((seq, base + dt.timedelta(hours=30, seconds=i), 7))
        seq += 1
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, fingerprint int")
    spikes = detect.error_spikes(df).collect()
    assert len(spikes) == 1 and spikes[0]["count"] == 40


def test_a_steady_trace_has_no_spikes(spark):
    begin = dt.datetime(2025, 6, 2)
    entries = spark.range(3 * 144 * 10).select(
        F.col("id").alias("seq"), (F.lit(begin) + F.make_dt_interval(mins="id")).alias("ts"), F.lit(7).alias("fingerprint"))
    assert detect.error_spikes(entries).count() == 0


def test_resent_files(spark):
    from tracefold.operators import audits

    rows = [
        (1, "m1", "landing/a.jsonl", dt.datetime(2025, 6, 2, 10)),
        (2, "m2", "landing/a.jsonl", dt.datetime(2025, 6, 2, 10)),
        (2, "m2", "landing/a.jsonl", dt.datetime(2025, 6, 2, 10)),  # a line repeated inside one file
        (2, "m2", "landing/a-resent.jsonl", dt.datetime(2025, 6, 2, 12)),
        (1, "m1", "landing/a-resent.jsonl", dt.datetime(2025, 6, 2, 12)),
        (3, "m3", "landing/a-resent.jsonl", dt.datetime(2025, 6, 2, 12)),
        (4, "m4", "landing/b.jsonl", dt.datetime(2025, 6, 2, 13)),
    ]
    df = spark.createDataFrame(rows, "seq bigint, message string, file_name string, file_modified timestamp")
    got = sorted(tuple(r) for r in audits.resent_files(df).collect())
    assert got == [("landing/a-resent.jsonl", 3, 2)]


def test_new_variants_per_day(spark):
    base = dt.datetime(2025, 6, 2, 10, 0, 0)
    bodies = [
        (base, " ERROR java.lang.IllegalStateException: a\n\tat x.Y.z(Y.java:10)\n"),
        (base + dt.timedelta(days=1), " ERROR java.lang.IllegalStateException: b\n\tat x.Y.z(Y.java:11)\n"),  # variant
        (base + dt.timedelta(days=1), " ERROR java.io.IOException: disk\n\tat x.Y.w(Y.java:3)\n"),  # new error
    ]
    rows = [(i, ts, b, i + 100) for i, (ts, b) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, body string, fingerprint int")
    got = sorted(tuple(r) for r in detect.new_variants_per_day(df).collect())
    assert got == [(dt.date(2025, 6, 2), 1, 1, 0), (dt.date(2025, 6, 3), 2, 1, 1)]


def test_a_date_is_read_once(spark):
    rows = spark.createDataFrame([("[2025-06-03 02:00:00,000", dt.datetime(2025, 6, 3, 15))], "date_key string, ts timestamp")
    timed = rows.select(detect.event_time(F.col("date_key"), F.col("ts")).alias("event_time"))
    assert timed.first()["event_time"] == dt.datetime(2025, 6, 3, 14)
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 2  # the date and, for its two readings, the hour
