"""Pack the tokens of documents into training sequences of one length.

Each document is cut into whole sequences and a rest. The lengths of all pieces
form a histogram, for which ``cutting_stock`` finds patterns that fill sequences
almost completely. Pieces of one length class are ranked, and their ranks decide
which sequence and place of a pattern they take. So the driver handles only the
histogram, and no document is cut more often than its length demands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.cutting_stock import plan_bins
from tracefold.llm.tokens import Tokenizer

STEP = 4  # tokens in a length class; a piece takes the room of its class
END = 0  # the id after each document
RANKED_TOGETHER = 100_000  # pieces of one class that are ranked in one group, about
BATCH_TOKENS = 1 << 20


def cut_documents(docs: DataFrame, length: int, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each row: ``id``, ``start``, ``length``, ``ids`` (32-bit numbers, low byte first) and ``doc_tokens``.

    Every document ends in the id 0, so a null or empty text has one token.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Tokenizer(tokenizer_dir)
        for batch in batches:
            rows, starts, ids, totals, held = [], [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                found = np.append(encode(text.as_py() or ""), np.uint32(END)).astype("<u4")
                for start in range(0, len(found), length):
                    rows.append(row)
                    starts.append(start)
                    ids.append(found[start : start + length].tobytes())
                    totals.append(len(found))
                held += len(found)
                if held >= BATCH_TOKENS or row == batch.num_rows - 1:
                    sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                    columns = [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), sizes, pa.array(ids, pa.binary()), pa.array(totals, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens"])
                    rows, starts, ids, totals, held = [], [], [], [], 0

    return docs.select(id_col, text_col).mapInArrow(cut, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint")


def _places(patterns: np.ndarray, times: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where the ranks of each class go: class, first and end rank, first sequence, place within the sequence.

    There are a few places for each pattern, however many pieces there are.
    """
    places = []
    ranked = np.zeros(patterns.shape[1], np.int64)
    sequence = 0
    for pattern, used in zip(patterns, times.tolist()):
        place = 0
        for size in np.flatnonzero(pattern)[::-1].tolist():
            for _ in range(int(pattern[size])):
                places.append((size, int(ranked[size]), int(ranked[size]) + used, sequence, place))
                ranked[size] += used
                place += 1
        sequence += used
    return places


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have an ``id``, a ``start`` and a ``length``.

    ``pieces`` must give the same rows each time it is read. Sequences hold at
    most ``length`` tokens, without gaps from 0 on. Equal pieces are ranked in
    any order.
    """
    spark = pieces.sparkSession
    classed = pieces.withColumn("class", F.ceil(F.col("length") / STEP).cast("int"))
    total = pieces.count()
    groups = max(1, total // RANKED_TOGETHER)
    classed = classed.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)).cast("int"))
    counts = tables.keep(classed.groupBy("class", "group").count(), "piece-lengths")
    demand = np.zeros(length // STEP + 1, np.int64)
    for row in counts.groupBy("class").agg(F.sum("count").alias("n")).collect():  # at most length / STEP rows
        demand[row["class"]] = row["n"]
    places = _places(*plan_bins(demand, length // STEP))
    lookup = spark.createDataFrame(places, "class int, low bigint, high bigint, sequence bigint, place int")

    earlier = Window.partitionBy("class").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("class", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("class", "group").orderBy("id", "start")
    ranked = classed.withColumn("rank", F.row_number().over(within) - 1).join(before, ["class", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("before", "group")
    placed = ranked.join(F.broadcast(lookup), "class").where("rank >= low AND rank < high")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("low"))
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    return placed.select(*pieces.columns, "sequence_id", "offset")
