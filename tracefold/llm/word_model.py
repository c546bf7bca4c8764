"""Word pair model with modified Kneser-Ney discounts, as large as the texts make it.

A word's probability after the word before it comes from how often other texts
hold the pair. What the discounts free goes to the word's spelling, as the
character model of its language has it, so that new words have a probability too.

No task holds the model. Texts are taken in blocks; the pairs of a block travel
in packed form to the shards that count them, and one sum for each text travels
back. All pairs after one word meet in one shard, which therefore knows how often
the word occurs. Only pairs after the commonest words are dealt over all shards;
how often those words occur is counted first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.ngram_counts import HELD, language_numbers, sum_by_key
from tracefold.llm.ngram_model import discounts
from tracefold.llm.textbytes import SpanHasher, chunks, scramble, word_spans

BLOCK_WORDS = 2_000_000  # words whose pairs a task holds before it sends them
SHARD_WORDS = 1_500_000  # words whose pairs one shard counts
TOGETHER, TASKS = 16, 64  # a task counts up to so many shards, one by one, if there are enough for so many tasks
COMMON = 4000  # a word is common if it is more than one in so many
PRECISION = 100  # counts of common words are short by less than one in so many
FIRST_BITS, SECOND_BITS = 26, 22  # of the two words' hashes, within a shard
COMMON_FIRST = 1 << (FIRST_BITS - 1)  # first words from here on are numbers of common words
STEP = 0.5  # spelling costs travel in whole steps of this many nats
SUM_STEP = 0.125  # and the sums of texts in steps of this many


@dataclass
class Layout:
    """How pairs are dealt: the number of shards, and the common first words (sorted hashes) with their counts."""

    shards: int
    common: np.ndarray
    counts: np.ndarray


def word_pairs(data: np.ndarray, offsets: np.ndarray, slots: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Start, end and text of each word, the hash of the word before it in its language, and its own hash.

    Before the first word of a text stands a word that occurs nowhere else.
    """
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(slots)), np.diff(first))
    words = hasher(data, starts, ends)
    before = np.concatenate([words[:1], words[:-1]])
    before[first[:-1][first[:-1] < first[1:]]] = 0
    return starts, ends, text, scramble(before + scramble(slots.astype(np.uint64) + np.uint64(1))[text]), words


def plan(docs: DataFrame, known: list[str], text_col: str = "text", lang_col: str = "lang") -> Layout:
    """Count all words, and find the common ones.

    A task does not report words so rare there that a common word's count hardly needs them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys, counts, held, total = SpanHasher(), [], [], 0, 0
        for batch in batches:
            slots = language_numbers(batch.column(1), known)
            for row, end, data, offsets in chunks(batch.column(0)):
                found, n = np.unique(word_pairs(data, offsets, slots[row:end], hasher)[3].view(np.int64), return_counts=True)
                keys.append(found)
                counts.append(n)
                held, total = held + len(n), total + int(n.sum())
                if held > HELD:
                    summed = sum_by_key(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, held = [summed[0]], [summed[1]], 0
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], ["word", "n"])
        if keys:
            found, n = sum_by_key(np.concatenate(keys), np.concatenate(counts))
            told = n * COMMON * PRECISION >= total  # at most COMMON * PRECISION words
            yield pa.RecordBatch.from_arrays([pa.array(found[told]), pa.array(n[told])], ["word", "n"])

    counted = docs.select(text_col, lang_col).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # The row without a word has the total. Fewer than COMMON words can be more than one in COMMON.
    rows = counted.orderBy(F.desc("n"), F.col("word").isNotNull()).limit(COMMON + 1).collect()
    total = rows[0]["n"] if rows else 0
    common = sorted((row["word"] % (1 << 64), row["n"]) for row in rows[1:] if row["word"] is not None and row["n"] * COMMON > total)
    return Layout(min(total // SHARD_WORDS + 1, 1 << 16), np.array([w for w, _ in common], np.uint64), np.array([n for _, n in common], np.int64))


def pair_keys(before: np.ndarray, words: np.ndarray, layout: Layout) -> np.ndarray:
    """Shard (16 bits), first word and second word of each pair in one number."""
    shards, second = np.uint64(layout.shards), np.uint64(SECOND_BITS)
    shard = (before >> np.uint64(32)) % shards
    first = before & np.uint64(COMMON_FIRST - 1)
    if len(layout.common):
        at = np.minimum(np.searchsorted(layout.common, before), len(layout.common) - 1)
        is_common = layout.common[at] == before
        shard = np.where(is_common, (scramble(before + words) >> np.uint64(32)) % shards, shard)
        first = np.where(is_common, at.astype(np.uint64) + np.uint64(COMMON_FIRST), first)
    return (shard << np.uint64(48)) | (first << second) | (words >> (np.uint64(64) - second))


def _pack(columns: list[np.ndarray]) -> bytes:
    """Numbers with their lowest bytes first, then the next ones, and so on; the high ones are mostly zero."""
    planes = [np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns]
    return pa.Codec("zstd", 1).compress(b"".join(planes), asbytes=True)


def _unpack(packed: bytes, rows: int, kinds: list[type]) -> list[np.ndarray]:
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    data = np.frombuffer(pa.Codec("zstd").decompress(packed, rows * sum(sizes), asbytes=True), np.uint8)
    columns, at = [], 0
    for kind, size in zip(kinds, sizes):
        columns.append(np.ascontiguousarray(data[at : at + rows * size].reshape(size, rows).T).view(kind).reshape(rows))
        at += rows * size
    return columns


SUMS = [np.uint32]
PAIRS = [np.uint64, np.uint32, np.uint32, np.uint8]  # gap to the pair before, text, how often the text has the pair, spelling


def pack_pairs(keys: np.ndarray, texts: np.ndarray, spelling: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Shard, number of pairs and packed pairs, from the pairs of a block in the order of its texts."""
    order = np.argsort(keys, kind="stable")
    keys, texts = keys[order], texts[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])])[: len(keys)])
    n = np.diff(np.append(first, len(keys))).astype(np.uint32)
    keys, texts = keys[first], texts[first].astype(np.uint32)
    costs = np.clip(np.rint(spelling[order[first]] / STEP), 0, 255).astype(np.uint8)
    shard = (keys >> np.uint64(48)).astype(np.int64)
    keys &= np.uint64((1 << 48) - 1)
    bounds = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(keys))
    for a, b in zip(bounds[:-1], bounds[1:]):
        gaps = np.diff(keys[a:b], prepend=np.uint64(0))
        yield int(shard[a]), int(b - a), _pack([gaps, texts[a:b], n[a:b], costs[a:b]])


def _unpack_pairs(packed: bytes, rows: int) -> tuple[np.ndarray, ...]:
    """Keys without the shard, in order, with text, count and spelling cost."""
    gaps, texts, n, spelling = _unpack(packed, rows, PAIRS)
    return np.cumsum(gaps, dtype=np.uint64), texts.astype(np.int64), n.astype(np.int64), spelling * STEP


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and the number of each value's run."""
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    return np.flatnonzero(new), np.cumsum(new) - 1


@dataclass
class Shard:
    """The different pairs of a shard (sorted) with their counts, and for the first word of each its count and what the discounts free."""

    keys: np.ndarray
    seen: np.ndarray
    discount: np.ndarray
    total: np.ndarray
    weight: np.ndarray


def count_pairs(parts: Iterator[tuple[np.ndarray, np.ndarray]], layout: Layout) -> Shard:
    """Sum the pairs and counts of all blocks; no more than the different pairs and some blocks are held at once."""
    keys, counts, held, known = [], [], 0, 0
    for key, n in parts:
        keys.append(key)
        counts.append(n)
        held += len(n)
        if held > known + SHARD_WORDS:
            summed = sum_by_key(np.concatenate(keys), np.concatenate(counts))
            keys, counts, held, known = [summed[0]], [summed[1]], len(summed[0]), len(summed[0])
    pairs, seen = sum_by_key(np.concatenate(keys), np.concatenate(counts))
    firsts = (pairs >> np.uint64(SECOND_BITS)).astype(np.int64)
    heads, word = _groups(firsts)
    total = np.add.reduceat(seen, heads)
    discount = discounts(seen)
    freed = np.add.reduceat(discount[np.minimum(seen, 3)], heads)
    common = firsts[heads] >= COMMON_FIRST
    total[common] = layout.counts[firsts[heads][common] - COMMON_FIRST]
    freed[common] *= layout.shards  # a shard has an even share of the different pairs
    return Shard(pairs, seen, discount, total[word], np.minimum(freed / total, 1)[word])


def pair_costs(shard: Shard, keys: np.ndarray, texts: np.ndarray, n: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """Negative log probability of each pair's second word after the first, for the pairs of a block.

    A text's own pairs are left out of the counts that judge it, so that a text
    cannot vouch for itself. After a common word, this means its pairs in this shard.
    """
    at = np.searchsorted(shard.keys, keys)
    of_text = (keys >> np.uint64(SECOND_BITS)).astype(np.int64) << 32 | texts
    order = np.argsort(of_text, kind="stable")
    runs, run = _groups(of_text[order])
    own = np.empty(len(n), np.int64)
    own[order] = np.add.reduceat(n[order], runs)[run]
    others, after = shard.seen[at] - n, shard.total[at] - own
    weight = np.where(after > 0, shard.weight[at], 1)
    p = (others - shard.discount[np.minimum(others, 3)]) / np.maximum(after, 1)
    return -np.log(np.minimum(p + weight * np.exp(-spelling), 1))


BLOCK = "shard int, block bigint, texts int, pairs int, packed binary"  # pairs is null for the rows of the texts themselves


def block_rows(block: int, rows: pa.Table, keys: np.ndarray, texts: np.ndarray, spelling: np.ndarray, shards: int) -> pa.RecordBatch:
    """What a block sends to the shards: its pairs, and the rows of its texts, which only pass through."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    sent = [(block % shards, None, sink.getvalue().to_pybytes()), *(pack_pairs(keys, texts, spelling) if len(keys) else ())]
    shard, pairs, packed = zip(*sent)
    same = [pa.array([value] * len(sent), kind) for value, kind in ((block, pa.int64()), (rows.num_rows, pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *same, pa.array(pairs, pa.int32()), pa.array(packed, pa.binary())],
                                      ["shard", "block", "texts", "pairs", "packed"])


def add_costs(blocks: DataFrame, layout: Layout, schema: str, cost: str) -> DataFrame:
    """The rows of all texts, with the summed costs of their pairs in the column ``cost``, which ``schema`` has last."""

    def count(table: pa.Table) -> pa.Table:
        through = table.filter(table["pairs"].is_null())
        table = table.filter(table["pairs"].is_valid())
        if not table.num_rows:
            return through
        shard, block, size, pairs = (np.asarray(table[name]).astype(np.int64) for name in ("shard", "block", "texts", "pairs"))
        _, first, of_block = np.unique(block, return_index=True, return_inverse=True)
        base = np.concatenate([[0], np.cumsum(size[first])])
        sums = np.zeros(base[-1])
        for one in np.unique(shard):
            packed = [(base[of_block[k]], table["packed"][int(k)].as_py(), int(pairs[k])) for k in np.flatnonzero(shard == one)]
            counted = count_pairs((_unpack_pairs(data, rows)[::2] for _, data, rows in packed), layout)
            for at, data, rows in packed:
                keys, texts, n, spelling = _unpack_pairs(data, rows)
                costs = np.bincount(texts, pair_costs(counted, keys, texts, n, spelling) * n)
                sums[at : at + len(costs)] += costs
        steps = np.rint(sums / SUM_STEP).astype(np.uint32)
        back = [_pack([steps[a:b]]) for a, b in zip(base[:-1], base[1:])]
        same = table.take(first).drop_columns("packed")
        return pa.concat_tables([through, same.append_column(table.schema.field("packed"), pa.array(back, table.schema.field("packed").type))])

    def collect(table: pa.Table) -> pa.Table:
        own = table.filter(table["pairs"].is_null())["packed"][0].as_py()
        rows = pa.ipc.open_stream(own).read_all()
        total = np.zeros(rows.num_rows)
        for sums in table.filter(table["pairs"].is_valid())["packed"]:
            total += _unpack(sums.as_py(), len(total), SUMS)[0]
        return rows.append_column(cost, pa.array(total * SUM_STEP))

    together = min(max(layout.shards // TASKS, 1), TOGETHER)
    return blocks.groupBy(F.expr(f"shard div {together}")).applyInArrow(count, BLOCK).groupBy("block").applyInArrow(collect, schema)
