"""Remove passages that occur more than once in a corpus, word by word.

A window is a run of ``WINDOW`` words of one document. Every word in a window
whose words also start anywhere else is removed, in all places.

Each window has an anchor: the least of the hashes of its short word runs.
Equal windows have equal anchors. So documents are cut into passages of
windows that share an anchor, and the anchor names the shard that a passage is
sent to. Passages that are equal within a task are sent once. A passage whose
anchor no other one has can match nothing. Of the rest each shard makes an
FM-index, through which the passages are streamed.

Word runs that are very frequent come last in the choice of anchors. Only
windows made of nothing else then have such an anchor, and these are copies of
each other, so no shard outgrows the rest. Frequent words travel as two bytes,
others as a 31-bit hash. Which words and runs count as frequent has no effect
on the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.textbytes import SpanHasher, chunks, scramble, window_hashes, word_spans
from tracefold.llm.word_index import WordIndex

WINDOW = 35
ANCHOR = 8  # words in the runs that anchors are chosen from
SLOT_BITS = 20  # frequencies of word runs are counted in this many bits of their hashes
SHORT_CODES = 1 << 15  # words that travel as two bytes
SHARD_WORDS = 2_000_000  # words that a shard's index holds, about
TASK_WORDS = 4_000_000  # words that a task cuts before it sends the passages

PASSAGES = "shard bigint, doc binary, start binary, windows binary, anchor binary, low binary, high binary"
_KEPT_LAST = np.uint64(1 << 31)


def frequencies(texts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of words, the sorted hashes of the most frequent words, and which slots hold a frequent word run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = SpanHasher(), 0
        slots = np.zeros(1 << SLOT_BITS, np.int64)
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                starts, ends, first = word_spans(data, offsets)
                words = hasher(data, starts, ends)
                runs, _ = window_hashes(words, first, ANCHOR)
                slots += np.bincount((runs >> np.uint64(64 - SLOT_BITS)).view(np.int64), minlength=len(slots))
                total += len(words)
                some, many = np.unique(words, return_counts=True)
                keys, where = np.unique(np.concatenate([keys, some[many > 1]]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, many[many > 1]]), len(keys)).astype(np.int64)
                if len(keys) > 8 * SHORT_CODES:
                    top = np.sort(np.argpartition(-counts, 4 * SHORT_CODES)[: 4 * SHORT_CODES])
                    keys, counts = keys[top], counts[top]
        often = np.flatnonzero(slots > 8 + (4 * total >> SLOT_BITS))
        kinds = np.repeat(np.arange(3, dtype=np.int32), [1, len(keys), len(often)])
        columns = [kinds, np.concatenate([[0], keys.view(np.int64), often]), np.concatenate([[total], counts, slots[often]])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n"])

    counted = texts.mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counted = tables.keep(counted, "word-frequencies")
    total = counted.where("kind = 0").agg(F.sum("n")).first()[0] or 0
    words = counted.where("kind = 1").orderBy(F.desc("n"), "key").limit(SHORT_CODES).select("key").toPandas()["key"]
    slots = counted.where("kind = 2").where(F.col("n") > 16 + (16 * total >> SLOT_BITS)).select("key").toPandas()["key"]
    frequent = np.zeros(1 << SLOT_BITS, bool)
    frequent[slots.to_numpy(np.int64)] = True
    return total, np.sort(words.to_numpy(np.int64).view(np.uint64)), frequent


def anchors(words: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and number of windows of each passage, neighbours whose anchor is the same word run in the same place; and the anchors.

    If a window's least run occurs in it twice, the first place counts. So a
    window that comes again within a few words never lies in the same passage.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = np.flatnonzero(text[: len(text) - WINDOW + 1] == text[WINDOW - 1 :]) if len(text) >= WINDOW else np.zeros(0, np.int64)
    if not len(windows):
        return windows, windows, words[:0]
    runs, at = window_hashes(words, first, ANCHOR)
    last = frequent[(runs >> np.uint64(64 - SLOT_BITS)).view(np.int64)]
    least = np.full(len(words), ~np.uint64(0))
    least[at] = (((runs >> np.uint64(33)) | np.where(last, _KEPT_LAST, np.uint64(0))) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        width += step
    place = (least[windows] & np.uint64(0xFFFFFFFF)).view(np.int64)
    begun = np.flatnonzero(np.append(True, np.diff(place) != 0))
    return windows[begun], np.diff(np.append(begun, len(windows))), runs[np.searchsorted(at, place[begun])]


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range between two bounds."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _sent(shards: int, anchor: np.ndarray, digest: np.ndarray, doc: np.ndarray, start: np.ndarray, windows: np.ndarray, first: np.ndarray,
          codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The passages of a task by shard. Copies within the task are known to be repeated, so only one of them brings its words."""
    anchor = scramble(anchor)
    shard = (anchor % np.uint64(shards)).view(np.int64)
    names = [column.split()[0] for column in PASSAGES.split(", ")]
    order = np.lexsort((digest, shard))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(digest[order]) != 0) | (np.diff(shard[order]) != 0)
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    copied = order[np.repeat(size > 1, size)]
    if len(copied):
        spread = np.append(np.arange(0, len(copied), 4096), len(copied))
        target = (scramble(digest[copied[spread[:-1]]]) % np.uint64(shards)).view(np.int64)
        places = [_blobs(column[copied], spread) for column in (doc, start, windows)]
        yield pa.RecordBatch.from_arrays([pa.array(target), *places, *[pa.nulls(len(target), pa.binary())] * 3], names)
    kept, again = order[new], size > 1
    sizes = windows[kept].astype(np.int64) + WINDOW - 1
    words = codes[_gather(first[kept], sizes)]
    rare = words >= SHORT_CODES
    bounds = np.append(np.flatnonzero(np.append(True, np.diff(shard[kept]) != 0)), len(kept))
    word_bounds = np.append(0, np.cumsum(sizes))[bounds]
    rare_bounds = np.append(0, np.cumsum(rare))[word_bounds]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(shard[kept[bounds[:-1]]]),
            _blobs(doc[kept], bounds),
            _blobs(np.where(again, -1, start[kept]).astype(np.int32), bounds),
            _blobs(windows[kept], bounds),
            _blobs((anchor[kept] >> np.uint64(32)).astype(np.uint32), bounds),
            _blobs(words.astype(np.uint16), word_bounds),
            _blobs((words[rare] >> 16).astype(np.uint16), rare_bounds),
        ],
        names,
    )


def passages(texts: DataFrame, shards: int, common: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """The passages of ``doc``, ``text`` packed by shard (``PASSAGES``); a start of -1 marks one that its task holds twice."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = SpanHasher(), [], 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, _, data, offsets in chunks(batch.column(1)):
                starts, ends, first = word_spans(data, offsets)
                words = hasher(data, starts, ends)
                at, count, anchor = anchors(words, first, frequent)
                if not len(at):
                    continue
                text = np.searchsorted(first, at, "right") - 1
                place = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[place] == words if len(common) else np.zeros(len(words), bool)
                codes = np.where(known, place, SHORT_CODES | (words >> np.uint64(32)).view(np.int64)).astype(np.uint32)
                digest = hasher.runs(words, at, at + count + WINDOW - 1)
                held.append([anchor, digest, ids[row + text], (at - first[text]).astype(np.int32), count.astype(np.uint8), at + size, codes])
                size += len(codes)
                if size >= TASK_WORDS:
                    yield from _sent(shards, *map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield from _sent(shards, *map(np.concatenate, zip(*held)))

    return texts.mapInArrow(cut, PASSAGES)


def repeated_windows(index: WordIndex, text: np.ndarray, first: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage number, first and last window of each stretch of windows that occur twice or more.

    A passage's windows overlap, so one search settles many of them: what ends
    with the first window and is unique rules out all windows that hold it, and
    a match that ends with the last window covers all windows inside it. Windows
    that neither search settles are halved.
    """
    found = []
    passage, low, high = np.arange(len(first)), np.zeros(len(first), np.int64), windows.astype(np.int64) - 1
    while len(passage):
        start = first[passage]
        reached = index.matching_starts(text, start + low + WINDOW, start + low) - start
        one = reached <= low
        found.append((passage[one], low[one], low[one]))
        low = np.where(one, low + 1, reached)
        open_ = low <= high
        passage, low, high = passage[open_], low[open_], high[open_]
        start = first[passage]
        reached = index.matching_starts(text, start + high + WINDOW, start + low) - start
        some = reached <= high
        found.append((passage[some], reached[some], high[some]))
        high = np.where(some, reached, high) - 1
        middle = (low + high) // 2
        parts = [(passage, low, middle), (passage, middle + 1, high)]
        passage, low, high = (np.concatenate(x) for x in zip(*parts))
        open_ = low <= high
        passage, low, high = passage[open_], low[open_], high[open_]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _search(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated stretches of one shard's passages: document, first word, and number of words."""
    sizes = windows.astype(np.int64) + WINDOW - 1
    first = np.cumsum(sizes) - sizes
    _, group, count = np.unique(anchor, return_inverse=True, return_counts=True)
    met = np.flatnonzero(count[group] > 1)
    doc, start, windows, sizes, first = doc[met], start[met], windows[met], sizes[met], first[met]
    codes = codes[_gather(first, sizes)]
    first = np.cumsum(sizes) - sizes
    digest = SpanHasher().runs(scramble(codes.astype(np.uint64)), first, first + sizes)
    order = np.argsort(digest, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.diff(digest[order]) != 0
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    known = start[order] < 0
    copied = np.repeat((size > 1) | np.logical_or.reduceat(known, np.flatnonzero(new)), size) if len(order) else known
    whole = order[copied & ~known]
    kept, alone = order[new], ~copied[new]
    found = passage = low = high = np.zeros(0, np.int64)
    if alone.any():
        sizes = sizes[kept]
        text = np.zeros(sizes.sum() + len(kept) + 1, np.int64)
        begins = np.cumsum(sizes + 1) - sizes
        text[_gather(begins, sizes)] = np.unique(codes[_gather(first[kept], sizes)], return_inverse=True)[1] + 1
        passage, low, high = repeated_windows(WordIndex(text), text, begins[alone], windows[kept][alone])
        found = kept[alone][passage]
    return (
        np.concatenate([doc[whole], doc[found]]),
        np.concatenate([start[whole], start[found] + low]),
        np.concatenate([windows[whole] + WINDOW - 1, high - low + WINDOW]),
    )


def repeats(sent: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``length`` in words of the stretches that are made of repeated windows."""

    def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and held:
                    yield shard, held
                    held = []
                shard = row["shard"]
                held.append(row)
        if held:
            yield shard, held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = lambda rows, name, kind: np.frombuffer(b"".join(row[name] for row in rows), kind)
        for _, rows in whole_shards(batches):
            for known in (True, False):
                part = [row for row in rows if (row["low"] is None) == known]
                if not part:
                    continue
                doc, start, windows = join(part, "doc", np.int64), join(part, "start", np.int32), join(part, "windows", np.uint8)
                if known:
                    found = doc, start, windows + np.int32(WINDOW - 1)
                else:
                    codes = join(part, "low", np.uint16).astype(np.uint32)
                    codes[codes >= SHORT_CODES] |= join(part, "high", np.uint16).astype(np.uint32) << 16
                    found = _search(doc, start, windows, join(part, "anchor", np.uint32), codes)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(found, (np.int64, np.int32, np.int32))], ["doc", "start", "length"])

    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "doc bigint, start int, length int")


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text's words outside the removed stretches, how many words it had, and how many are gone."""
    kept, n_words, n_removed = [], [], []
    for row, end, data, offsets in chunks(texts):
        starts, ends, first = word_spans(data, offsets)
        n_words.append(np.diff(first))
        for k in range(row, end):
            a, b = first[k - row], first[k - row + 1]
            change = np.zeros(b - a + 1, np.int64)
            gone = removed[k].values
            if gone is not None:
                start, length = (np.asarray(gone.field(name)) for name in ("start", "length"))
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
            stay = np.flatnonzero(np.cumsum(change)[:-1] == 0) + a
            n_removed.append(int(b - a - len(stay)))
            whole = data[offsets[k - row] : offsets[k - row + 1]].tobytes()
            shift = offsets[k - row]
            kept.append(b" ".join([whole[i:j] for i, j in zip((starts[stay] - shift).tolist(), (ends[stay] - shift).tolist())]) if texts[k].is_valid else None)
    counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
    text = pa.array(kept, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([text, pa.array(counts, pa.int64()), pa.array(n_removed, pa.int64())], ["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the input row, its text without repeated passages), ``n_words`` (before) and ``n_removed``.

    The words that stay are joined by one space. A null text stays null and has
    no words; a text that loses all its words becomes empty, and one of fewer
    than ``WINDOW`` words loses none. Rows that are equal in id and text are
    copies of each other like any other rows. ``doc`` is a struct of the
    input's columns, so their names cannot clash.
    """
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(F.col(text_col).alias("text"))
    total, common, frequent = frequencies(texts)
    shards = 1 + 3 * total // SHARD_WORDS
    sent = passages(docs.select(key.alias("doc"), F.col(text_col).alias("text")), shards, common, frequent)
    found = tables.keep(repeats(sent), "repeated-passages")
    removed = found.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    changed = F.arrow_udf(_without, "text string, n_words bigint, n_removed bigint")
    joined = rows.join(removed, "doc", "left").withColumn("new", changed(F.col("row").getField(text_col), "removed"))
    return joined.select(F.col("row").withField(f"`{text_col}`", F.col("new.text")).alias("doc"), "new.n_words", "new.n_removed")
