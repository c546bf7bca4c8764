"""Find documents that hold benchmark items, also in edited form.

Items are cut into runs of three words, and it is counted how many documents hold
each. An item's seeds are its ``SEEDS`` rarest runs among those that occur at all.
Counts with as many digits are equally rare, so that all parts of an item have seeds.
Documents that hold a seed give the passage around it. If the passage holds
enough of the item's words to reach the least score, both are aligned word by
word (Smith-Waterman). The score is what share of a perfect match the best
alignment reaches.

An edited copy keeps some of the item's runs, and these occur in few documents,
so they are among the seeds. Runs that the edits broke occur nowhere and take no
place.

Words are letters and digits only, with A to Z in lower case. Tasks get a bit
table of fixed size that tells which runs may matter; joins settle the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.textbytes import SpanHasher, chunks, window_hashes, word_spans

RUN = 3  # words in a row that lead from a document to an item
BITS = 24  # the bit table has 2**BITS bits, 2 MB
SEEDS = 16  # runs of an item that lead to it
MATCH, MISMATCH, GAP = 2, -1, -1
CELLS = 4_000_000  # cells of alignment tables held at once

GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False


def _runs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word of each text, and the hash and first word of each run."""
    starts, ends, first = word_spans(data, offsets, GAPS)
    words = hasher(data, starts, ends)
    return words, first, *window_hashes(words, first, RUN)


def _in_table(runs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = runs & np.uint64((1 << BITS) - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _bit_table(runs: DataFrame) -> np.ndarray:
    """The bits of all ``run`` hashes, at most 2**18 numbers."""
    place = F.col("run").bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = runs.select(F.shiftright(place, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[np.asarray(words["word"].combine_chunks())] = np.asarray(words["bits"].combine_chunks())
    return table.view(np.uint64)


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, its ``words`` and its ``runs`` as hashes; items of fewer than three words have no runs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                words, first, runs, at = _runs(data, offsets, hasher)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(_short(words)))
                run_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], lists, run_lists], ["item", "words", "runs"])

    id_type = items.schema[id_col].dataType.simpleString()
    return items.select(id_col, text_col).mapInArrow(split, f"item {id_type}, words array<int>, runs array<bigint>")


def _short(words: np.ndarray) -> np.ndarray:
    """Word hashes as 32-bit numbers; 0 and 1 are left for padding."""
    return np.maximum(words >> np.uint64(33), 2).astype(np.int32)


def run_counts(docs: DataFrame, bits: np.ndarray, text_col: str) -> DataFrame:
    """``run`` and ``n``: how many documents hold each run in the bit table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, runs, counts = SpanHasher(fold_case=True), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                _, first, found, at = _runs(data, offsets, hasher)
                hit = _in_table(found, bits)
                found, text = found[hit], np.searchsorted(first, at[hit], "right")
                order = np.lexsort((found, text))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(found[order]) != 0) | (np.diff(text[order]) != 0)
                found = found[order[new]]
                runs, place = np.unique(np.concatenate([runs, found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, np.ones(len(found), np.int64)]), len(runs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], ["run", "n"])

    return docs.select(text_col).mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def passages(docs: DataFrame, bits: np.ndarray, reach: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``first_word``, ``words`` and ``runs``: each passage of up to ``reach`` words on either side of runs in the bit table."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for row, _, data, offsets in chunks(batch.column(1)):
                words, first, runs, at = _runs(data, offsets, hasher)
                hit = _in_table(runs, bits)
                runs, at = runs[hit], at[hit]
                if not len(at):
                    continue
                text = np.searchsorted(first, at, "right") - 1
                low = np.maximum(at - reach, first[text])
                high = np.minimum(at + RUN + reach, first[text + 1])
                begins = np.concatenate([[True], (text[1:] != text[:-1]) | (low[1:] > high[:-1])])
                starts = np.flatnonzero(begins)
                stops = np.append(starts[1:], len(at))
                short = _short(words)
                columns = [
                    batch.column(0).take(pa.array(row + text[starts])),
                    pa.array(low[starts] - first[text[starts]], pa.int64()),
                    pa.array([short[a:b] for a, b in zip(low[starts], high[stops - 1])], pa.list_(pa.int32())),
                    pa.array([np.unique(runs[a:b]).view(np.int64) for a, b in zip(starts, stops)], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "first_word", "words", "runs"])

    return docs.select(id_col, text_col).mapInArrow(cut, f"id {id_type}, first_word bigint, words array<int>, runs array<bigint>")


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of each item with its text: the score and the word of the text where it ends.

    All pairs move on together, one word of the items at a time.
    """
    pairs, width = len(items), max(len(text) for text in texts)
    item = np.zeros((pairs, max(len(x) for x in items)), np.int32)
    text = np.ones((pairs, width), np.int32)
    for k in range(pairs):
        item[k, : len(items[k])] = items[k]
        text[k, : len(texts[k])] = texts[k]
    steps = -GAP * np.arange(1, width + 1, dtype=np.int32)
    row = np.zeros((pairs, width + 1), np.int32)
    best, end = np.zeros(pairs, np.int32), np.zeros(pairs, np.int64)
    for k in range(item.shape[1]):
        through = row[:, :-1] + np.where(text == item[:, k : k + 1], MATCH, MISMATCH)
        now = np.maximum(np.maximum(through, row[:, 1:] + GAP), 0)
        now = np.maximum.accumulate(now + steps, axis=1) - steps  # gaps in the item: a value falls by one for each word
        at = now.argmax(axis=1)
        top = now[np.arange(pairs), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
        row[:, 1:] = now
    return best, end


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The id of each document that holds an item, the item's id, ``score`` (up to 1) and ``last_word``, where the match ends.

    One row for each document and item, the best match. Clean documents have
    none, like null and empty texts. Items with fewer than three words, or
    null, are never found.
    """
    items = tables.keep(item_words(benchmark, item_id_col, item_text_col), "benchmark-items")
    longest = items.where(F.size("runs") > 0).agg(F.max(F.size("words"))).first()[0]
    runs = items.select("item", F.explode("runs").alias("run")).distinct()
    counted = runs.join(run_counts(docs, _bit_table(runs.select("run")), text_col), "run")
    rarest = Window.partitionBy("item").orderBy(F.length(F.col("n").cast("string")), "run")  # "run" is a hash, so ties are broken at random
    seeds = tables.keep(counted.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= SEEDS).select("item", "run"), "benchmark-seeds")
    found = passages(docs, _bit_table(seeds.select("run")), longest or 0, id_col, text_col)
    found = tables.keep(found, "benchmark-passages")
    pairs = found.withColumn("run", F.explode("runs")).join(seeds, "run").select("id", "first_word", "words", "item").distinct()
    pairs = pairs.join(items.select("item", F.col("words").alias("item_words")), "item")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item = [np.asarray(x.values) for x in batch.column(3)]
            text = [np.asarray(x.values) for x in batch.column(2)]
            best, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
            # No alignment matches more words of an item than the passage holds.
            possible = np.flatnonzero([np.isin(a, b).sum() >= least_score * len(a) for a, b in zip(item, text)])
            order = possible[np.argsort([len(text[k]) for k in possible])] if len(possible) else possible
            at = 0
            while at < len(order):
                some = order[at : at + max(1, CELLS // (8 * len(text[order[min(at + 500, len(order) - 1)]]) + 1))][:500]
                best[some], end[some] = align([item[k] for k in some], [text[k] for k in some])
                at += len(some)
            scores = best / (MATCH * np.array([len(x) for x in item]))
            columns = [batch.column(0), batch.column(4), pa.array(scores), pa.array(np.asarray(batch.column(1)) + end)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "last_word"])

    types = [f"{name} {pairs.schema[name].dataType.simpleString()}" for name in ("id", "item")]
    scored = pairs.select("id", "first_word", "words", "item_words", "item").mapInArrow(score, f"{', '.join(types)}, score double, last_word bigint")
    kept = scored.where(F.col("score") >= least_score).groupBy("id", "item").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return kept.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "best.score", "best.last_word")
