"""Compress vectors to one byte for each of their parts (product quantization).

Vectors are cut into equal parts. Each part position has a codebook of at most
``ENTRIES`` entries, and a part is stored as the number of its nearest entry.
The codebooks are learned in rounds over all vectors, in whole numbers, so that
results do not depend on the order of the rows.

Parts that lie close together are handled together. Within a chunk of vectors,
the parts at one position are sorted along a Hilbert curve and cut into flat
blocks, each stored with its bounding box and its sum. In a round, an entry
that is farther from the whole box than another one at its farthest corner
cannot be nearest to any part inside. If one entry is left, the block's sum
stands for its parts. Otherwise only the short list is compared with each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold.llm import tables

SCALE = 256
PARTS = 16
ENTRIES = 64
CHUNK = 1 << 14  # vectors sorted together
BLOCK = 32  # parts in a block
LARGEST = float(1 << 16)  # with larger components, squared distances might leave 64 bits


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of whole-number points along a Hilbert curve through their bounding box.

    This is Skilling's method: undo the rotations of each level from the
    highest bit down, then take the Gray code across the axes.
    """
    axes = points.shape[1] if points.shape[1] < 63 else 63
    bits = max(1, min(16, 63 // axes))
    low = points.min(0)
    shift = max(0, int((points.max(0) - low).max()).bit_length() - bits)
    x = [((points[:, k] - low[k]) >> shift).astype(np.int64) for k in range(axes)]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(axes):
            inverted = (x[k] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[k]) & below)
            x[0] = np.where(inverted, x[0] ^ below, x[0] ^ swap)
            if k:
                x[k] = x[k] ^ swap
    for k in range(1, axes):
        x[k] ^= x[k - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(axes):
            key = (key << 1) | (((x[k] ^ flip) >> level) & 1)
    return key


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int32).reshape(len(vectors), -1)


CHUNK_COLUMNS = ["order", "values", "low", "high", "sums"]


def _blocks(numbers: np.ndarray) -> list[bytes]:
    """The chunk's parts by position, sorted and with their blocks' boxes and sums (``CHUNK_COLUMNS``)."""
    columns: list[list[bytes]] = [[], [], [], [], []]
    begins = np.arange(0, len(numbers), BLOCK)
    for part in np.split(numbers, PARTS, axis=1):
        order = np.argsort(hilbert_keys(part), kind="stable").astype(np.uint16)
        values = part[order]
        boxes = np.minimum.reduceat(values, begins), np.maximum.reduceat(values, begins)
        sums = np.add.reduceat(values.astype(np.int64), begins)
        for column, array in zip(columns, (order, values, *boxes, sums)):
            column.append(np.ascontiguousarray(array).tobytes())
    return [b"".join(column) for column in columns]


def chunk_vectors(vectors: DataFrame) -> DataFrame:
    """Chunks of ``vector``, as ``CHUNK_COLUMNS``, with the ``row`` that came with each vector in ``rows``."""
    schema = T.StructType([T.StructField(name, T.BinaryType()) for name in CHUNK_COLUMNS] + [T.StructField("rows", T.ArrayType(vectors.schema["row"].dataType))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            rows = pa.concat_arrays(table["row"].chunks)
            packed = _blocks(_whole_numbers(pa.concat_arrays(table["vector"].chunks)))
            listed = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed] + [listed], schema.names)

    return vectors.mapInArrow(pack, schema)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, CHUNK - size)
            held.append(part)
            size += part.num_rows
            batch = batch.slice(part.num_rows)
            if size == CHUNK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def nearest(values: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each block, -1 for blocks whose parts differ, and of each part in these; ties to the lower number.

    The second array holds ``distance * len(entries) + entry`` of every part of the open blocks.
    """
    under, over = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
    most = (np.maximum(-under, -over) ** 2).sum(2)  # -under is how far an entry lies from the low side, -over from the high one
    listed = least <= most.min(1)[:, None]
    alone = listed.sum(1) == 1
    block, entry = np.nonzero(listed & ~alone[:, None])
    first = np.flatnonzero(np.append(True, np.diff(block) != 0)) if len(block) else np.zeros(0, np.int64)
    rows = np.minimum(block[:, None] * BLOCK + np.arange(BLOCK), len(values) - 1)
    distance = np.zeros(rows.shape, np.int64)
    for k in range(values.shape[1]):
        distance += (values[rows, k].astype(np.int64) - entries[entry, k][:, None]) ** 2
    ranked = distance * len(entries) + entry[:, None]
    best = np.minimum.reduceat(ranked, first) if len(first) else ranked
    return np.where(alone, listed.argmax(1), -1), best


def _parts(chunk: dict, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Order, values, boxes and sums of each part position."""
    arrays = [np.frombuffer(chunk["order"], np.uint16), *(np.frombuffer(chunk[name], kind).reshape(-1, width) for name, kind in
              (("values", np.int32), ("low", np.int32), ("high", np.int32), ("sums", np.int64)))]
    return zip(*(np.split(array, PARTS) for array in arrays))


def _totals(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """How many parts are nearest to each entry (``slot``, counted over all codebooks), and their sum."""
    _, size, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((PARTS, size), np.int64), np.zeros((PARTS, size, width), np.int64)
        for batch in batches:
            for chunk in batch.to_pylist():
                for k, (_, values, low, high, sums) in enumerate(_parts(chunk, width)):
                    block, best = nearest(values, low, high, codebooks[k])
                    sizes = np.minimum(BLOCK, len(values) - BLOCK * np.arange(len(block)))
                    one = block >= 0
                    np.add.at(count[k], block[one], sizes[one])
                    np.add.at(total[k], block[one], sums[one])
                    rows = np.flatnonzero(~one)[:, None] * BLOCK + np.arange(BLOCK)
                    entry, rows = (best % size)[rows < len(values)], rows[rows < len(values)]
                    np.add.at(count[k], entry, 1)
                    np.add.at(total[k], entry, values[rows].astype(np.int64))
        slots = [pa.array(np.arange(PARTS * size)), pa.array(count.ravel())]
        yield pa.RecordBatch.from_arrays([*slots, *(pa.array(total[..., k].ravel()) for k in range(width))], ["slot", "n", *(f"s{k}" for k in range(width))])

    columns = [f"s{k}" for k in range(width)]
    found = chunks.select(CHUNK_COLUMNS).mapInArrow(assign, "slot bigint, n bigint, " + ", ".join(f"{c} bigint" for c in columns))
    return found.groupBy("slot").agg(*(F.sum(c).alias(c) for c in ["n", *columns]))


def _codes(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row``, ``code`` and ``error`` of every vector."""
    _, size, width = codebooks.shape
    digits = np.array([list(f"{k:02x}".encode()) for k in range(256)], np.uint8)
    row = T.StructField("row", chunks.schema["rows"].dataType.elementType)
    schema = T.StructType([row, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("rows"))
            for at, chunk in enumerate(batch.drop_columns(["rows"]).to_pylist()):
                rows = lists[at].values
                code, error = np.zeros((len(rows), PARTS), np.int64), np.zeros(len(rows), np.int64)
                for k, (order, values, low, high, _) in enumerate(_parts(chunk, width)):
                    block, best = nearest(values, low, high, codebooks[k])
                    entry = np.repeat(block, BLOCK)
                    entry[entry < 0] = (best % size).ravel()
                    code[order, k] = entry = entry[: len(rows)]
                    error[order] += ((values.astype(np.int64) - codebooks[k][entry]) ** 2).sum(1)
                text = np.ascontiguousarray(digits[code]).reshape(-1)
                bounds = np.arange(len(rows) + 1, dtype=np.int32) * 2 * PARTS
                codes = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([rows, codes, pa.array(error)], schema.names)

    return chunks.mapInArrow(assign, schema)


def compress(vectors: DataFrame, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The input's other columns with ``code`` and ``error`` for each usable vector, and the codebooks (part, entry, component).

    Components become ``floor(256 * x)``. The first codebooks are the parts of
    the vectors with the ``ENTRIES`` smallest ids, rows with equal ids in the
    order of their vectors, rows without an id last. An entry that no part is
    nearest to stays. ``code`` has two hexadecimal digits for each part, and
    ``error`` is the squared distance to what the code stands for. Vectors are
    left out if they are null or empty or have a component that is null, not
    finite or 65,536 or more in size, and if their length differs from that of
    the vector with the smallest id. That length must be a multiple of ``PARTS``.
    """
    vector = F.col(vector_col)
    kept = vectors.where(_usable(vector) & (F.size(vector) > 0))
    first = kept.select(F.col(id_col).alias("id"), vector.alias("vector")).orderBy(F.asc_nulls_last("id"), "vector")
    length = (first.select(F.size("vector")).first() or [PARTS])[0]
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    start = first.where(F.size("vector") == length).limit(ENTRIES).collect()
    numbers = np.floor(np.array([row["vector"] for row in start], np.float64).reshape(-1, length) * SCALE).astype(np.int64)
    codebooks = np.stack(np.split(numbers, PARTS, axis=1))
    others = F.struct(*(F.col(name) for name in vectors.columns if name != vector_col)).alias("row")
    chunks = tables.keep(chunk_vectors(kept.where(F.size(vector) == length).select(others, vector.alias("vector"))), "vector-chunks")
    for _ in range(rounds if len(start) else 0):
        for slot, n, *sums in _totals(chunks, codebooks).where("n > 0").collect():
            codebooks[slot // len(start), slot % len(start)] = np.array(sums) // n
    return tables.keep(_codes(chunks, codebooks).select("row.*", "code", "error"), "vector-codes"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
