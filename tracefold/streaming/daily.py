"""A page of error statistics for each day, kept right while messages for old days still land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold.functions.dates import parse_lenient_12h
from tracefold.operators.messages import entries_of
from tracefold.plans.folded import FoldedTable
from tracefold.streaming.windows import EVERY_10_SECONDS


def dated_entries(lines: DataFrame) -> DataFrame:
    """``(day, fingerprint, seq, text, body)`` of landed lines whose message has a date; ``text`` is the message's 64-bit hash."""
    entries = entries_of(lines.select("seq", "message"), "drop")
    day = F.to_date(parse_lenient_12h(F.when(F.startswith("date_key", F.lit("[")), F.substr("date_key", F.lit(2)))))
    return entries.select(day.alias("day"), "fingerprint", "seq", F.xxhash64("date_key", "body").alias("text"), "body").where("day IS NOT NULL")


def message_table(spark: SparkSession, target: str) -> FoldedTable:
    """Which messages were counted, each once, however often its file lands."""
    return FoldedTable(spark, f"{target}/messages", "day date, fingerprint int, seq bigint, text bigint", DataFrame.distinct)


def body_table(spark: SparkSession, target: str) -> FoldedTable:
    """One trace for each fingerprint."""
    merge = lambda rows: rows.groupBy("fingerprint").agg(F.max_by("body", "seq").alias("body"), F.max("seq").alias("seq"))
    return FoldedTable(spark, f"{target}/bodies", "fingerprint int, body string, seq bigint", merge)


def daily_errors(counted: DataFrame) -> DataFrame:
    """``(day, fingerprint, entries, previous, is_new)``: ``previous`` counts the day before, ``is_new`` marks the first day of all."""
    entries = counted.groupBy("day", "fingerprint").agg(F.count("*").alias("entries"))
    days = Window.partitionBy("fingerprint").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    previous = F.when(follows, F.lag("entries").over(days)).otherwise(0).cast("bigint")
    return entries.select("day", "fingerprint", "entries", previous.alias("previous"), (F.row_number().over(days) == 1).alias("is_new"))


def _escaped(text: str):
    column = F.col(text)
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        column = F.replace(column, F.lit(sign), F.lit(name))
    return column


def write_pages(report: DataFrame, bodies: DataFrame, folder: str) -> None:
    """Write an HTML page for each day of the report to ``folder/day=<day>``, most frequent errors first; other days stay."""
    mark = F.when(F.col("is_new"), " (new)").otherwise("")
    title = F.format_string("<h2>%d: %d entries, %d the day before%s</h2>", "fingerprint", "entries", "previous", mark)
    errors = report.join(bodies.select("fingerprint", "body"), "fingerprint")
    errors = errors.select("day", (-F.col("entries")).alias("place"), "fingerprint", F.concat(title, F.lit("<pre>"), _escaped("body"), F.lit("</pre>")).alias("value"))
    heads = report.groupBy("day").agg(F.sum("entries").alias("n")).select(
        "day", F.lit(-(1 << 62)).alias("place"), F.lit(0).alias("fingerprint"),
        F.format_string("<!DOCTYPE html><meta charset=\"utf-8\"><title>Errors of %s</title><h1>%d errors on %s</h1>", F.col("day").cast("string"), "n", F.col("day").cast("string")).alias("value"))
    pages = heads.unionByName(errors).repartition("day").sortWithinPartitions("day", "place", "fingerprint").select("day", "value")
    pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").text(folder)


def report_days(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that counts landed lines and rewrites the pages of the days that each batch changes.

    A late message changes the page of its day, that of the day after, and that
    of the day its error was new on until then.
    """
    spark = lines.sparkSession
    counted, bodies = message_table(spark, target), body_table(spark, target)

    def run(batch: DataFrame, batch_id: int) -> None:
        version = counted.version()
        if batch_id > version:
            landed = f"{target}/landed/{batch_id}"
            dated_entries(batch).write.mode("overwrite").parquet(landed)
            entries = spark.read.parquet(landed)
            bodies.add(bodies.merge(entries.select("fingerprint", "body", "seq")), batch_id)
            rows = entries.select("day", "fingerprint", "seq", "text").distinct()
            held = counted.read()
            after = daily_errors(held.unionByName(rows).distinct())
            changed = after.exceptAll(daily_errors(held)).select("day").distinct()
            # The pages come before the batch counts as done. If they fail, the batch is repeated as a whole.
            write_pages(after.join(changed, "day"), bodies.read(), f"{target}/pages")
            counted.add(rows, batch_id, version)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_10_SECONDS)).start()
