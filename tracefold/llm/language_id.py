"""Tell the language of a text with bit-sliced Bloom filters of n-grams.

A table of 64-bit words holds the filters of 64 languages: bit ``l`` of a word
belongs to language ``l``. There are as many tables as the languages need. An
n-gram has two words in each; the bits set in both are the languages that use it. A text goes to the language that uses most of its
n-grams, after the share expected from false positives is taken off.

A language uses an n-gram that makes up at least ``MIN_SHARE`` of its n-grams
and is not far more usual elsewhere. So a language has at most ``1 / MIN_SHARE``
of them, and the filters have a fixed size however much text is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.ngram_counts import UNKNOWN, count_ngrams, languages
from tracefold.llm.textbytes import chunks, per_text, scramble, starts_of

SIZE = 4  # bytes in an n-gram
WORDS = 1 << 20  # words of a filter table, 8 MB
MIN_SHARE = 1e-5
MIN_RATIO = 0.2  # least share, against the language that uses the n-gram most


def _letters() -> np.ndarray:
    """Bytes with case folded (as far as single bytes show it); 0 for what is no letter."""
    table = np.zeros(256, np.int64)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    table[128:159] = np.arange(160, 191)  # capitals of the Latin-1 range
    return table


def letter_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, -1 where that byte is no letter; other characters read as a gap."""
    letters = _letters()[data]
    cut = starts_of(offsets, len(data))
    codes, earlier = letters.copy(), letters
    for k in range(1, SIZE):
        earlier = np.concatenate([earlier[:1], earlier[:-1]])
        earlier[cut] = 0
        codes |= earlier << (8 * k)
    return np.where(letters > 0, codes, -1)


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = scramble(codes.astype(np.uint64))
    return (mixed & np.uint64(WORDS - 1)).astype(np.int64), (mixed >> np.uint64(40)).astype(np.int64) & (WORDS - 1)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and the filter tables, from documents whose language is known.

    At most ``1 / MIN_SHARE`` n-grams a language come to the driver.
    """
    known_docs = docs.where(F.col(lang_col).isNotNull())
    known = languages(known_docs, lang_col)
    counted = count_ngrams(known_docs, known, letter_ngrams, text_col, lang_col).where(F.col("slot") < len(known))
    totals = counted.groupBy("slot").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), "slot").select("slot", "ngram", (F.col("n") / F.col("total")).alias("share"))
    found = shares.where(F.col("share") >= MIN_SHARE).toArrow()
    slot, ngram, share = (np.asarray(found[name].combine_chunks()) for name in ("slot", "ngram", "share"))
    kinds, at = np.unique(ngram, return_inverse=True)
    most = np.zeros(len(kinds))
    np.maximum.at(most, at, share)
    used = share >= MIN_RATIO * most[at]
    group, bit = np.divmod(slot[used].astype(np.int64), 64)
    filters = np.zeros((-(-len(known) // 64), WORDS), np.uint64)
    for place in _places(ngram[used]):
        np.bitwise_or.at(filters, (group, place), np.uint64(1) << bit.astype(np.uint64))
    return known, filters


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def predict(docs: DataFrame, known: list[str], filters: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score``, the share (0 to 1) of the text's n-grams behind it.

    A text without letters, a null text, or any text if no language was
    learned, gets ``und`` and 0. Equal scores go to the first language in the
    alphabet. Other columns of the input take no part.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [(k // 64, np.uint64(k % 64)) for k in range(len(known))]
        filled = np.array([np.count_nonzero(filters[group] & (np.uint64(1) << bit)) / WORDS for group, bit in places])
        by_chance = filled**2
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                codes = letter_ngrams(data, offsets)
                first, second = _places(codes)
                users = [np.where(codes >= 0, table[first] & table[second], np.uint64(0)) for table in filters]
                total = per_text(codes >= 0, offsets)
                shares = np.zeros((max(len(known), 1), end - row))
                for k, (group, bit) in enumerate(places):
                    hits = per_text((users[group] >> bit) & np.uint64(1), offsets)
                    shares[k] = (hits / np.maximum(total, 1) - by_chance[k]) / (1 - by_chance[k])
                best = shares.argmax(axis=0)
                texts = batch.column(1)[row:end]
                ascii_letter = per_text((data | 32) - np.uint8(97) < 26, offsets) > 0
                lettered = ascii_letter.copy()
                for k in np.flatnonzero(~ascii_letter & (total > 0)):
                    lettered[k] = _has_letter(texts[int(k)].as_py())
                names = np.array([*known, UNKNOWN], object)[np.where(lettered & bool(known), best, len(known))]
                top = np.where(lettered, np.clip(shares.max(axis=0), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(names, pa.string()), pa.array(top)], ["id", "lang_pred", "score"]
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
