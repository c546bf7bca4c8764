"""Reject documents by simple counts and by how predictable their text is.

First come rules on counts (too few words, too much repetition). Then two
n-gram models of the document's language, counted over all texts, judge it: one
of characters its spelling, one of word pairs the order of its words. Each
language has a band around its median; text above it is unlike the language,
such as other alphabets, random strings and words in no order, and text whose
spelling is below it is monotonous.

The columns of a result are those named in each docstring; other columns of the
input, whatever their names, take no part. A null text is an empty text. A null
language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm import ngram_model, word_model
from tracefold.llm.ngram_counts import count_ngrams, language_numbers
from tracefold.llm.textbytes import SpanHasher, chunks, line_spans, per_text, scramble, window_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words in a window that counts as repeated

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIELDS = {**{name: "bigint" for name in MEASURES}, "log_spelling": "double"}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _own(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that equal each other only within one text."""
    return scramble(hashes + scramble(text.astype(np.uint64) + np.uint64(1)))


def count_measures(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> dict[str, np.ndarray]:
    """The counts of each text that the rules use."""
    texts = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    leads = np.ones(256, np.int64)
    leads[128:192] = 0  # later bytes of a character
    leads[[9, 10, 11, 12, 13, 32]] = 0
    is_symbol = np.zeros(256, np.int64)
    is_symbol[list(SYMBOLS)] = 1

    windows, at = window_hashes(hasher(data, starts, ends), first, WINDOW)
    text_of_word = np.repeat(np.arange(texts), n_words)
    again = at[_repeats(_own(text_of_word[at], windows))]
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0

    line_starts, line_ends, first_line = line_spans(data, offsets)
    text_of_line = np.repeat(np.arange(texts), np.diff(first_line))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    text_of_line, lines = text_of_line[with_word], hasher(data, line_starts[with_word], line_ends[with_word])
    distinct = np.unique(_own(text_of_line, lines), return_index=True)[1]
    n_lines = np.bincount(text_of_line, minlength=texts)

    return {
        "n_words": n_words,
        "word_chars": per_text(leads[data], offsets),
        "n_symbols": per_text(is_symbol[data], offsets),
        "n_dup_lines": n_lines - np.bincount(text_of_line[distinct], minlength=texts),
        "n_repeat_words": per_text(covered, first),
    }


def fit_models(docs: DataFrame, known: list[str], text_col: str = "text", lang_col: str = "lang") -> dict[int, list[ngram_model.Level]]:
    """A model for each language number, counted over all texts.

    The counts come to the driver: at most 64**4 n-grams for each
    language, in practice some hundred thousand each.
    """
    table = count_ngrams(docs, known, ngram_model.ngram_codes, text_col, lang_col).toArrow()
    slots, ngrams, n = (np.asarray(table[name].combine_chunks()) for name in ("slot", "ngram", "n"))
    return {int(slot): ngram_model.fit(ngrams[slots == slot], n[slots == slot]) for slot in np.unique(slots)}


def measure(docs: DataFrame, models: dict[int, list[ngram_model.Level]], known: list[str], id_col: str = "doc_id",
            text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: the id, the language's number (``slot``), the counts of ``MEASURES``, ``log_spelling`` and ``log_perplexity``.

    ``log_spelling`` is the mean negative log probability of the text's bytes
    under its language's character model, null for an empty text.
    ``log_perplexity`` is that of the characters of its words, each with the gap
    after it, under the word pairs of all other texts; null without words.
    """
    layout = word_model.plan(docs, known, text_col, lang_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, block = SpanHasher(), TaskContext.get().partitionId() << 32
        rows, pairs, texts, held = [], [], 0, 0
        for batch in batches:
            slots = language_numbers(batch.column(2), known)
            for row, end, data, offsets in chunks(batch.column(1)):
                columns = count_measures(data, offsets, hasher)
                codes, log_p = ngram_model.ngram_codes(data, offsets), np.zeros(len(data))
                for slot in np.unique(slots[row:end]):
                    mine = np.repeat(slots[row:end] == slot, np.diff(offsets))
                    if mine.any():
                        log_p[mine] = ngram_model.log_probability(models[int(slot)], codes[mine].astype(np.int64))
                size = np.diff(offsets)
                mean = -per_text(log_p, offsets) / np.maximum(size, 1)
                rows.append(pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(slots[row:end].astype(np.int32)), *(pa.array(columns[name].astype(np.int64)) for name in MEASURES), pa.array(mean, mask=size == 0)],
                    ["id", "slot", *FIELDS],
                ))
                starts, ends, text, before, words = word_model.word_pairs(data, offsets, slots[row:end], hasher)
                spelled = np.concatenate([[0], np.cumsum(-log_p)])
                spelling = spelled[np.minimum(ends + 1, offsets[text + 1])] - spelled[starts]
                pairs.append((word_model.pair_keys(before, words, layout), (text + texts).astype(np.uint32), spelling.astype(np.float32)))
                texts, held = texts + end - row, held + len(words)
                if held > word_model.BLOCK_WORDS:
                    yield word_model.block_rows(block, pa.Table.from_batches(rows), *map(np.concatenate, zip(*pairs)), layout.shards)
                    rows, pairs, texts, held, block = [], [], 0, 0, block + 1
        if rows:
            yield word_model.block_rows(block, pa.Table.from_batches(rows), *map(np.concatenate, zip(*pairs)), layout.shards)

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    blocks = docs.select(id_col, text_col, lang_col).mapInArrow(describe, word_model.BLOCK)
    measured = word_model.add_costs(blocks, layout, f"id {id_type}, slot int, {fields}, cost double", "cost")
    per_character = F.expr("CASE WHEN n_words > 0 THEN cost / (word_chars + n_words) END")
    return measured.withColumn("log_perplexity", per_character).drop("cost").withColumnRenamed("id", id_col)


def base_failed(min_words: int = 20, max_repeated_percent: int = 30):
    """True for a text with too few words, or with too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def judge(measured: DataFrame, below: float = 0.15, above: float = 1.0, unordered: float = 0.12) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``measure``.

    The limits are distances from the medians of a language's documents that
    pass the count rules. ``log_spelling`` may be ``below`` under to ``above``
    over its median. ``log_perplexity`` may be ``unordered`` over its median, and
    anything under it, as copies of other documents are.
    """
    judged = measured.withColumn("base_failed", base_failed())
    medians = judged.where(~F.col("base_failed")).groupBy("slot").agg(
        F.percentile_approx("log_spelling", 0.5, 1000).alias("spelling"), F.percentile_approx("log_perplexity", 0.5, 1000).alias("perplexity")
    )
    middle = medians.collect()  # one row a language
    if not middle:
        return judged.withColumn("kept", F.lit(False))

    def distance(measure: str, median: str) -> Column:
        return F.col(measure) - F.create_map(*(F.lit(x) for row in middle for x in (row["slot"], row[median])))[F.col("slot")]

    usual = distance("log_spelling", "spelling").between(-below, above) & (distance("log_perplexity", "perplexity") <= unordered)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
