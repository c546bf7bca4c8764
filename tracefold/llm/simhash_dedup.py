"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits, cut into 16 segments on a ring. If two fingerprints
differ in at most ``t`` bits, then from some segment on, the differences in the
next ``l`` segments never exceed ``l * t / 16``, for every ``l``. The first
segments of such a chain must be equal, and so must one half of the next ones.
These bits are the keys under which fingerprints meet. Pairs that meet are held
to the whole chain, and then to the full distance.

Equal fingerprints meet once, as one. Within a key only links that connect its
fingerprints are reported, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.components import connected_components
from tracefold.llm.textbytes import chunks, scramble

SEGMENTS, SEGMENT_BITS = 16, 4
SEED = 42
BLOCK = 16_384  # fingerprints of one key that a task compares with each other
ROWS = 1_000_000  # rows handled at once, and linked pairs held
SHINGLES = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is 1 if it is set in more than half of the hashes of the text's shingles; 0 without words."""
    import xxhash

    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle, len(words))
    begins = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends[width - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES):
        bits = np.unpackbits(hashes[at : at + SHINGLES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``fingerprint`` (as a signed number). A null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in chunks(batch.column(1)):
                whole = data.tobytes()
                found += [fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"id {id_type}, fingerprint bigint")


def _from(start: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """The fingerprints turned so that segment ``start`` comes first, in the lowest bits."""
    low = np.uint64(SEGMENT_BITS) * np.asarray(start, np.uint64)
    return (values >> low) | (values << ((np.uint64(64) - low) & np.uint64(63)))


def _mask(first: int, last: int) -> np.uint64:
    return np.uint64(((1 << ((last - first) * SEGMENT_BITS)) - 1) << (first * SEGMENT_BITS))


def _chain(distance: int) -> tuple[int, int]:
    """Segments at the start of a chain without any difference, and with one at most."""
    equal = max(n for n in range(SEGMENTS + 1) if n * distance < SEGMENTS)
    return equal, max(n for n in range(SEGMENTS + 1) if n * distance < 2 * SEGMENTS)


def meeting_keys(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint, and the fingerprint of each key.

    A key is a hash of the bits that are equal, with the start of the chain in
    its lowest bits.
    """
    equal, one = _chain(distance)
    middle = (equal + one) // 2
    keys = []
    for start in range(SEGMENTS):
        turned = _from(start, values)
        for half, (a, b) in enumerate(((equal, middle), (middle, one))):
            bits = turned & (_mask(0, equal) | _mask(a, b))
            hashed = scramble(scramble(bits) + np.uint64(2 * start + half + 1))
            keys.append((hashed & ~np.uint64(SEGMENTS - 1)) | np.uint64(start))
    return np.concatenate(keys), np.tile(values, 2 * SEGMENTS)


def near(a: np.ndarray, b: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Whether fingerprints have a chain of small differences from segment ``start`` on, and are close as a whole."""
    differ = _from(start, a ^ b)
    fits = np.ones(len(a), bool)
    for allowed in range(distance):
        last = max(n for n in range(SEGMENTS + 1) if n * distance < (allowed + 1) * SEGMENTS)
        fits &= np.bitwise_count(differ & _mask(0, last)) <= allowed
    fits[fits] = np.bitwise_count(differ[fits]) <= distance
    return fits


def _join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the least label among them; labels are positions."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low < high
        if not open_.any():
            return
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label[:] = label[label]


def _connect(group: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of each group; ``group`` is sorted and ends in the start of the chain."""
    start = group & (SEGMENTS - 1)
    label = np.arange(len(values))
    active, gap = label[:-1], 1
    held: list[tuple[np.ndarray, np.ndarray]] = []
    while len(active):
        active = active[active + gap < len(values)]
        active = active[group[active] == group[active + gap]]
        a = active[label[active] != label[active + gap]]
        a = a[near(values[a], values[a + gap], start[a], distance)]
        if len(a):
            held.append((a, a + gap))
        gap += 1
        if held and (not len(active) or sum(len(x) for x, _ in held) > ROWS // 8 or gap % 64 == 0):
            _join_up(label, *(np.concatenate(x) for x in zip(*held)))
            held = []
    if held:
        _join_up(label, *(np.concatenate(x) for x in zip(*held)))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return values[label[moved]], values[moved]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of many rows, cut so that rows with the same first column stay together; rows come sorted by it."""
    held: list[list[np.ndarray]] = []
    size, wanted = 0, ROWS
    for batch in batches:
        held.append([np.asarray(column) for column in batch.columns])
        size += batch.num_rows
        if size >= wanted:
            columns = [np.concatenate(x) for x in zip(*held)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield [column[:cut] for column in columns]
            held, size = [[column[cut:] for column in columns]], size - cut
            wanted = max(ROWS, 2 * size)
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def links(distinct: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """``a`` and ``b``: links that connect all fingerprints at ``distance`` or fewer bits, over any number of steps.

    ``distinct`` has one column of different fingerprints. A key that more
    than ``block`` of them share is cut into parts, and each two parts are
    compared in a group of their own.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = meeting_keys(np.asarray(batch.column(0)).view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values.view(np.int64))], ["key", "value"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of the keys that few share; for others, the parts that each fingerprint is compared with."""
        for key, value in _whole_groups(batches):
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            size = np.diff(np.append(first, len(key)))
            large = size > block
            few = np.repeat(~large, size)
            a, b = _connect(key[few], value[few].view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int64())], ["a", "b", "pair"]
            )
            for at, n in zip(first[large], size[large]):
                parts = -(-int(n) // (block // 2))
                own = np.arange(n) % parts
                for other in range(parts):
                    pair = np.minimum(own, other) * parts + np.maximum(own, other)
                    columns = [value[at : at + n], np.full(n, key[at]), pair.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "pair"])

    def connect_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, value in _whole_groups(batches):
            a, b = _connect(group, value.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    met = distinct.mapInArrow(keyed, "key bigint, value bigint").repartition("key").sortWithinPartitions("key")
    found = tables.keep(met.mapInArrow(connect, "a bigint, b bigint, pair bigint"), "fingerprint-links")
    group = F.xxhash64("b", "pair").bitwiseAND(F.lit(-SEGMENTS)).bitwiseOR(F.col("b").bitwiseAND(F.lit(SEGMENTS - 1)))
    parts = found.where("pair IS NOT NULL").select(group.alias("group"), F.col("a").alias("value"))
    across = parts.repartition("group").sortWithinPartitions("group").mapInArrow(connect_parts, "a bigint, b bigint")
    return found.where("pair IS NULL").select("a", "b").unionByName(across)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    The last is the least id among all documents that can be reached over
    fingerprints at ``distance`` or fewer bits. Texts without words share the
    fingerprint 0. Rows without an id belong to a group but never name it.
    """
    marked = tables.keep(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = tables.keep(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(links(firsts.select("fingerprint"), distance))
    named = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # Kept as a table, so that the join below can split a fingerprint that many documents share.
    names = tables.keep(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    joined = marked.join(names, "fingerprint").withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
    return joined.select(F.col("id").alias(id_col), "fingerprint", "component_id")
