"""Reduction of landed log files, as a stream or as a restartable stream.

The landing folder receives JSON Lines files; the stream reads them in
modification order, a set number per batch, and reduces every batch into the
Parquet store. Restarting on the same checkpoint reads only files not read
before, so a stream stopped part way and restarted after more files landed
ends with the same store as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracefold.plans.store import ParquetStore
from tracefold.sources.landing import read_directory
from tracefold.streaming.reduce import reduce_stream


def reduce_landing(
    spark: SparkSession,
    landing: str,
    store: ParquetStore,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1,
    on_malformed: str = "drop",
    max_file_age: str | None = None,
    preview_rows: int = 0,
    compact_every: int | None = None,
    fmt: str = "json",
) -> StreamingQuery:
    """Start the reduction of the files landing under ``landing`` into ``store``.

    ``max_files_per_trigger`` bounds the size of a micro-batch; the store's
    content does not depend on it, only its batch numbering does.
    """
    stream = read_directory(spark, landing, max_files_per_trigger=max_files_per_trigger, fmt=fmt, max_file_age=max_file_age)
    return reduce_stream(stream, store, checkpoint, trigger, on_malformed=on_malformed, preview_rows=preview_rows,
                         raw_columns=["seq", "message", "file_name"], compact_every=compact_every)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
