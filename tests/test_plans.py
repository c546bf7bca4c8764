"""The core jobs stay in the JVM, prune their scans and aggregate before they shuffle."""

import io
from contextlib import redirect_stdout

import tracefold.jobs as jobs


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_on_the_core_path(spark, sf001):
    for job in (jobs.backfill_reduce, jobs.to_kv, jobs.timeline_report, jobs.fingerprint_counts, jobs.hourly_fingerprint_counts):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_prefix_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.dictionary_report(spark, sf001))
    assert "PushedFilters" in plan and "StringStartsWith(key,hashes)" in plan


def test_no_single_partition_exchange(spark, sf001):
    for job in (jobs.to_kv, jobs.timeline_report, jobs.fingerprint_counts, jobs.restore_messages, jobs.overwrite_audit,
                jobs.collision_audit, jobs.dangling_occurrences, jobs.exception_class_counts):
        assert "SinglePartition" not in _plan(job(spark, sf001))


def test_store_aggregates_partially(spark, sf001):
    plan = _plan(jobs.to_kv(spark, sf001))
    assert plan.count("partial_max_by") >= 2
    assert "SinglePartition" not in plan


def test_hot_keys_are_split_in_joins(spark):
    """One trace owns a third of the rows; the final plans split it, with the other side aggregated as in the jobs."""
    from pyspark.sql import functions as F

    from tracefold.operators import detect, reduce, snapshot

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") % 997).cast("int"))
        entries = spark.range(30_000).select(
            F.col("id").alias("seq"), F.format_string("[d%06d", "id").alias("date_key"), hot.alias("fingerprint"),
            F.concat(F.lit(" ERROR body "), hot).alias("body"),
        ).repartition(16)
        occurrences, dictionary = reduce.build_occurrences(entries), reduce.build_dictionary(entries)
        restored = reduce.restore_messages(occurrences, dictionary)
        dangling = snapshot.dangling_occurrences(reduce.to_kv(occurrences, dictionary.where("fingerprint <> 7")))
        # every fingerprint differs, but all differ only in the message: one group
        variants = entries.select("seq", F.col("seq").cast("int").alias("fingerprint"), F.concat(F.lit(" ERROR a.B: "), "seq").alias("body"))
        groups = detect.near_duplicate_groups(variants)
        for frame, rows in ((restored, 30_000), (dangling, 10_000 + 20), (groups, 30_000)):
            assert abs(len(frame.collect()) - rows) <= 20
            plan = _plan(frame)
            assert "skew=true" in plan and "Window" not in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_command_line_lists_every_job():
    from tracefold.__main__ import available_jobs

    names = set(available_jobs())
    assert {"backfill_reduce", "timeline_report", "window_counts", "top_traces"} <= names
    assert "reduce_records_to_kv" not in names and "backfill" not in names


def test_command_line_runs_a_job(spark, sf001, scratch):
    from tracefold.__main__ import main

    assert main(["dictionary_report", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["key", "report"]
