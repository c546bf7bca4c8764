"""Draw documents so that the sample resembles a target corpus.

Features are runs of words, hashed into a fixed number of buckets. A bucket's
gain is the logarithm of how much more often it occurs in the target than in
the documents. A document's weight is the sum of its features' gains. Adding
Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the exponential of the weights.

The lowest score drawn is found without sorting all scores. A quantile sketch
gives a bracket, exact counts outside it show that the cutoff lies inside or
widen it, and only the rows in the bracket are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables
from tracefold.llm.ranking import ranked
from tracefold.llm.textbytes import chunks, per_text, word_spans

SCALE = 1000  # gains, weights and scores are whole numbers of thousandths
BRACKET = 0.001  # first width of the bracket on either side, as a share of the documents

GAPS = np.ones(256, bool)  # letters and digits make words, and all characters beyond ASCII
GAPS[48:58] = GAPS[97:123] = GAPS[128:] = False
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32


def _crc_table() -> np.ndarray:
    """How each byte changes a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1 == 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()
LONG_WORD = 48  # bytes beyond which a word is hashed on its own


def add_bytes(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 states, not yet inverted, after each has taken in its span of bytes."""
    state, sizes = state.copy(), ends - starts
    for k in np.flatnonzero(sizes > LONG_WORD):
        state[k] = zlib.crc32(data[starts[k] : ends[k]], int(~state[k])) ^ 0xFFFFFFFF
    active = np.flatnonzero(sizes <= LONG_WORD)
    at = 0
    while len(active):
        active = active[sizes[active] > at]
        old = state[active]
        state[active] = CRC[(old ^ data[starts[active] + at]) & 0xFF] ^ (old >> 8)
        at += 1
    return state


def features(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run up to ``longest``: the bucket of each run, and where each text's runs start."""
    data = SMALL[data]
    starts, ends, first = word_spans(data, offsets, GAPS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(starts))
    state = add_bytes(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, ends)
    for size in range(1, longest + 1):
        yield (~state).astype(np.int64) % buckets, np.searchsorted(at, first)
        inside = np.flatnonzero(at + size < len(starts))
        inside = inside[text[at[inside] + size] == text[at[inside]]]
        at, state = at[inside], state[inside]
        state = CRC[(state ^ 32) & 0xFF] ^ (state >> 8)
        state = add_bytes(state, data, starts[at + size], ends[at + size])


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of the one column ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                for found, _ in features(data, offsets, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain; one more feature in every bucket keeps the ratios finite."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, text_col: str) -> DataFrame:
    """The rows as a struct ``doc``, with ``n_words``, ``n_features`` and ``weight``."""

    def weights(texts: pa.Array) -> pa.Array:
        parts = []
        for row, end, data, offsets in chunks(texts):
            n_words, n_features, weight = None, np.zeros(end - row, np.int64), np.zeros(end - row, np.int64)
            for found, first in features(data, offsets, len(gain), longest):
                n_words = np.diff(first) if n_words is None else n_words
                n_features += np.diff(first)
                weight += per_text(gain[found], first)
            parts.append((n_words, n_features, weight))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], ["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weights, "n_words bigint, n_features bigint, weight bigint")
    return docs.select(F.struct("*").alias("doc"), weighed(F.col(text_col)).alias("w")).select("doc", "w.*")


def _cutoff(scored: DataFrame, order: list, count: int, drawn: int, width: float = BRACKET) -> DataFrame:
    """The ``drawn`` first of the ``count`` rows in ``order``, of which the first is by falling ``score``."""
    share = 1 - drawn / count
    while True:
        low, high = scored.agg(F.percentile_approx("score", F.array(F.lit(max(share - width, 0.0)), F.lit(min(share + width, 1.0))), 10000)).first()[0]
        over = F.lit(False) if share + width >= 1 else F.col("score") > high
        under = F.lit(False) if share - width <= 0 else F.col("score") < low
        above, below = scored.agg(F.count_if(over), F.count_if(under)).first()
        if above < drawn <= count - below:
            break
        width *= 8
    inside = ranked(scored.where(~over & ~under), *order).where(F.col("place") <= drawn - above).drop("place")
    return scored.where(over).unionByName(inside)


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 0, buckets: int = 10_000, longest: int = 1,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``, the place among those drawn.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, the highest scores first, ties to the smaller id. The rank of all
    others is null. A null or empty text has no features and weight 0. The
    noise comes from ``seed`` and the id, so a second run draws the same; rows
    without an id share theirs and come last among ties.
    """
    gain = gains(bucket_counts(docs.select(text_col), buckets, longest), bucket_counts(target.select(text_col), buckets, longest))
    drawn_from = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"doc.{id_col}").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(drawn_from.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(SCALE) * F.ln(-F.ln(chance)))
    weighed = weigh(docs, gain, longest, text_col)
    columns = [F.col(f"doc.{id_col}").alias("id"), "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("long_enough")]
    scored = tables.keep(weighed.select(*columns, F.monotonically_increasing_id().alias("row")), "document-scores")
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")]
    eligible = scored.where("long_enough")
    count = eligible.count()
    result = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    drawn = count * percent // 100
    if not drawn:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    places = ranked(_cutoff(eligible, order, count, drawn), *order, name="rank").select("row", "rank")
    return scored.join(places, "row", "left").select(*result, "rank")
