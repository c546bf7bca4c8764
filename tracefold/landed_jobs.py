"""Runnable jobs over landed files, from the table that lists their lines.

``log_files`` holds each line of each landed file. Spark writes these lines to
a landing folder, one subfolder for each file name, and the jobs stream from
there. Where batches are numbered by file, all of them are written at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold import session as sessions
from tracefold.files import drain, reduce_landing
from tracefold.plans.store import ParquetStore
from tracefold.sources.landing import read_directory as stream_directory

AVAILABLE_NOW = {"availableNow": True}
FILES_PER_TRIGGER = 1000


def _log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions.prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/log_files.parquet")


def land(log_files: DataFrame, landing: str) -> None:
    """Add the lines to the landing folder as JSON Lines, in a folder for each file name."""
    log_files.select("seq", "message", "file_name").write.mode("append").partitionBy("file_name").json(landing)


def ranked(log_files: DataFrame) -> DataFrame:
    """Each line with ``batch_id``, the place of its file by modification time and name, from 0 on."""
    files = log_files.groupBy("file_name").agg(F.min("file_modified").alias("modified"))
    place = F.row_number().over(Window.orderBy("modified", "file_name")) - 1  # one row for each file, not for each line
    return log_files.join(files.select("file_name", place.cast("int").alias("batch_id")), "file_name")


def _reduce(spark: SparkSession, folder: str) -> ParquetStore:
    store = ParquetStore(spark, f"{folder}/store")
    drain(reduce_landing(spark, f"{folder}/landing", store, f"{folder}/checkpoint", AVAILABLE_NOW, FILES_PER_TRIGGER))
    return store


def _file_batches(spark: SparkSession, tables_dir: str, name: str) -> ParquetStore:
    store = ParquetStore(spark, sessions.run_folder(spark, name) + "/store")
    store.write_batches(ranked(_log_files(spark, tables_dir)).select("batch_id", "seq", "message"))
    return store


def reduce_files_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed files into the store; the store as key-value rows."""
    lines, folder = _log_files(spark, tables_dir), sessions.run_folder(spark, "reduce-files")
    land(lines, f"{folder}/landing")
    return _reduce(spark, folder).kv()


def resume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the earlier half of the files, stop, land the others, and go on from the checkpoint."""
    lines, folder = ranked(_log_files(spark, tables_dir)), sessions.run_folder(spark, "resume")
    half = (lines.agg(F.max("batch_id")).first()[0] or 0) // 2
    land(lines.where(F.col("batch_id") <= half), f"{folder}/landing")
    _reduce(spark, folder)
    land(lines.where(F.col("batch_id") > half), f"{folder}/landing")
    return _reduce(spark, folder).kv()


def read_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the landed files, read as a stream, with its file name."""
    lines, folder = _log_files(spark, tables_dir), sessions.run_folder(spark, "read-directory")
    land(lines, f"{folder}/landing")
    stream = stream_directory(spark, f"{folder}/landing", FILES_PER_TRIGGER, named_folders=True)
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
    drain(writer.trigger(**AVAILABLE_NOW).start())
    return spark.read.schema("seq bigint, message string, file_name string").parquet(f"{folder}/out")


def write_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one store batch for each landed file; what every batch wrote."""
    return _file_batches(spark, tables_dir, "write-batch").batch_rows()


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the batches of all landed files into one row per key; the store as key-value rows."""
    store = _file_batches(spark, tables_dir, "compact")
    store.compact()
    return store.kv()


def dictionary_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the stored body of each fingerprint changed from one landed file to the next."""
    return _file_batches(spark, tables_dir, "churn").dictionary_churn()
