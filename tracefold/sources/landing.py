"""Log messages landed as files in a directory.

Each landed file holds JSON Lines records ``{"seq": ..., "message": ...}``; a
multi-line trace stays one record. The stream declares its schema instead of
inferring it, takes a set number of files per batch, reads files in
modification order and remembers read files in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("message", T.StringType())])


def read_directory(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
    fmt: str = "json",
    max_file_age: str | None = None,
    named_folders: bool = False,
) -> DataFrame:
    """Stream ``(seq, message, file_name)`` from files landing under ``path``.

    ``file_name`` is the file's path relative to ``path``; or, with
    ``named_folders``, the name of the folder ``file_name=<name>`` it lies in. ``max_file_age``
    widens the window of files considered (Spark's default is a week), which a
    backfill over old files needs.
    """
    if named_folders:
        reader = spark.readStream.schema(T.StructType([*LANDED_SCHEMA, T.StructField("file_name", T.StringType())]))
    else:
        reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    if fmt == "json":
        stream = reader.option("multiLine", "false").json(path)
    elif fmt == "parquet":
        stream = reader.parquet(path)
    else:
        raise ValueError("fmt must be 'json' or 'parquet'")
    if named_folders:
        return stream.select("seq", "message", "file_name")
    root = path.rstrip("/")
    relative = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape(root) + "/", "")
    return stream.select("seq", "message", relative.alias("file_name"))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
