"""Character n-gram model with modified Kneser-Ney smoothing.

Texts are read as symbols of 64 classes (small letters, capitals, digits, kinds
of punctuation, classes of non-ASCII bytes), four at a time. A language thus has
at most 64**4 different n-grams however much text was counted, which bounds the
size of its model. It tells how a language spells its words; ``word_model`` tells
which words follow each other. Counts are made by Spark over whole texts; the model
keeps, for each order, one sorted array of n-gram codes and one of log probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tracefold.llm.ngram_counts import sum_by_key
from tracefold.llm.textbytes import WHITE, starts_of

ORDER = 4
BITS = 6


def _symbols() -> np.ndarray:
    table = np.full(256, 31, np.int32)  # other ASCII characters
    table[WHITE] = 0
    table[97:123] = np.arange(1, 27)
    table[65:91] = 27
    table[48:58] = 28
    table[[ord(c) for c in ".,;:!?"]] = 29
    table[[ord(c) for c in "'\"()-"]] = 30
    high = np.arange(128, 256)
    table[high] = np.where(high < 192, 32 + high % 16, 48 + high % 16)
    return table


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each byte; a text starts after white space."""
    symbols = _symbols()[data]
    cut = starts_of(offsets, len(data))
    codes, earlier = symbols.copy(), symbols
    for k in range(1, ORDER):
        earlier = np.concatenate([earlier[:1], earlier[:-1]])
        earlier[cut] = 0
        codes |= earlier << (BITS * k)
    return codes


def suffix(codes: np.ndarray, order: int) -> np.ndarray:
    return codes & ((1 << (BITS * order)) - 1)


@dataclass
class Level:
    """One order of the model: sorted n-gram codes with their log probability, sorted contexts with their log weight."""

    ngrams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in a sorted array, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from n-grams counted once, twice, and three times or more.

    The closed form needs n-grams counted once to four times; a small or
    saturated table lacks them, and then takes the usual middle values.
    """
    n = [int((counts == k).sum()) for k in range(1, 5)]
    if min(n) == 0:
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


def fit(ngrams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The model of one language, lowest order first, from its counted n-grams.

    Below the highest order an n-gram counts once for each symbol seen before
    it. Every order is interpolated with the one below, the lowest with the
    uniform distribution over all symbols, so that every n-gram has a probability.
    """
    tables = [sum_by_key(ngrams.astype(np.int64), counts.astype(np.int64))]
    for order in range(ORDER - 1, 0, -1):
        longer = tables[0][0]
        tables.insert(0, sum_by_key(suffix(longer, order), np.ones(len(longer), np.int64)))
    levels: list[Level] = []
    for order, (keys, seen) in enumerate(tables, 1):
        discount = discounts(seen)[np.minimum(seen, 3)]
        contexts, total = sum_by_key(keys >> BITS, seen)
        _, freed = sum_by_key(keys >> BITS, discount)
        weight = freed / np.maximum(total, 1)
        at, _ = _find(contexts, keys >> BITS)
        below = np.exp(log_probability(levels, suffix(keys, order - 1))) if levels else np.full(len(keys), 1 / (1 << BITS))
        p = (seen - discount) / total[at] + weight[at] * below if len(keys) else np.zeros(0)
        levels.append(Level(keys, np.log(p), contexts, np.log(weight)))
    return levels


def log_probability(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each n-gram's last symbol after the others."""
    out = np.zeros(len(codes))
    left = np.arange(len(codes))
    for order in range(len(levels), 0, -1):
        level, wanted = levels[order - 1], suffix(codes[left], order)
        at, there = _find(level.ngrams, wanted)
        out[left[there]] += level.log_p[at[there]]
        left, wanted = left[~there], wanted[~there]
        at, there = _find(level.contexts, wanted >> BITS)
        out[left[there]] += level.log_weight[at[there]]
    out[left] -= BITS * np.log(2)
    return out
