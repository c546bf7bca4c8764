"""Count character n-grams for each language over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.textbytes import chunks

UNKNOWN = "und"
HELD = 4_000_000  # n-grams a task holds before it sums them


def languages(docs: DataFrame, lang_col: str = "lang") -> list[str]:
    """All languages of the documents, in alphabetical order."""
    return sorted(row["name"] for row in docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("name")).distinct().collect())


def language_numbers(column: pa.Array, known: list[str]) -> np.ndarray:
    """The number of each row's language in ``known``; any other language has the number after the last."""
    found = pc.index_in(pc.fill_null(column.cast(pa.string()), UNKNOWN), pa.array(known, pa.string()))
    return np.asarray(pc.fill_null(found, len(known)))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_ngrams(docs: DataFrame, known: list[str], encode: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``slot`` (language number), ``ngram`` and ``n``: how often each n-gram occurs in all texts.

    ``encode`` takes bytes and text offsets and gives a code under 2**32 for
    the n-gram that ends at each byte, or -1 where none does. Every task sums
    its own counts first, so the shuffle carries each n-gram once a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            slots = language_numbers(batch.column(1), known).astype(np.int64)
            for row, end, data, offsets in chunks(batch.column(0)):
                codes = encode(data, offsets)
                slot_of_byte = np.repeat(slots[row:end], np.diff(offsets))
                for slot in np.unique(slots[row:end]):
                    found, n = np.unique(codes[(slot_of_byte == slot) & (codes >= 0)], return_counts=True)
                    keys.append(found.astype(np.int64) | (slot << 32))
                    counts.append(n)
                    held += len(n)
                if held > HELD:
                    summed = sum_by_key(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, held = [summed[0]], [summed[1]], 0
        if keys:
            found, n = sum_by_key(np.concatenate(keys), np.concatenate(counts))
            for at in range(0, len(found), 100_000):
                part, some = found[at : at + 100_000], n[at : at + 100_000]
                columns = [(part >> 32).astype(np.int32), part & 0xFFFFFFFF, some.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "ngram", "n"])

    partial = docs.select(text_col, lang_col).mapInArrow(count, "slot int, ngram bigint, n bigint")
    return partial.groupBy("slot", "ngram").agg(F.sum("n").alias("n"))
