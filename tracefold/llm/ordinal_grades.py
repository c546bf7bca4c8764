"""Grade documents with a cumulative-link model on hashed text.

One weight for each feature gives a document's score; ordered thresholds cut
the scores into grades: ``P(grade <= k) = sigmoid(threshold[k] - score)``. The
features are the words (letters only, case folded), how they begin, the last
bytes of each written word, which show stray punctuation, and the classes of
length and repetition that the text belongs to. Each counts once in a document.
Most weights are zero, so that a long text is not judged by its many plain words.

A null text is an empty text and has no features. Columns other than those
named take no part, and pass unchanged through ``accepted``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.textbytes import SpanHasher, chunks, per_text, scramble, word_spans

MAX_RATED = 10_000  # ratings that the model learns from: those whose id has the smallest hashes
MIN_RATED = 10  # ratings in which a feature must occur
HEAD, TAIL = 4, 2  # bytes at the start of a word, and at the end of a written one
EPOCHS, SETTLED = 300, 20
PENALTY = 2.0  # on the size of weights: a feature must explain more ratings than this

NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False


def features(data: np.ndarray, offsets: np.ndarray, plain: SpanHasher, folded: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit features of each text, one text after the other, and where each text's begin."""
    text = np.arange(len(offsets) - 1, dtype=np.uint64) << np.uint64(32)
    starts, ends, first = word_spans(data, offsets, NOT_LETTERS)
    of_word = np.repeat(text, np.diff(first))
    words = np.unique(_feature(0, folded(data, starts, ends)) | of_word)
    heads = _feature(1, folded(data, starts, np.minimum(ends, starts + HEAD))) | of_word
    starts, ends, first_written = word_spans(data, offsets)
    tails = _feature(2, plain(data, np.maximum(starts, ends - TAIL), ends)) | np.repeat(text, np.diff(first_written))

    limits = np.append(text, np.uint64(len(text)) << np.uint64(32))
    count, distinct = np.diff(first), np.diff(np.searchsorted(words, limits))
    length = _feature(3, np.log2(count + 1).astype(np.uint64)) | text
    repetition = _feature(4, (8 * distinct // np.maximum(count, 1)).astype(np.uint64)) | text
    found = np.unique(np.concatenate([words, heads, tails, length, repetition]))
    return found.astype(np.uint32), np.searchsorted(found, limits)


def _feature(kind: int, value: np.ndarray) -> np.ndarray:
    """32 bits for a value of one kind of feature."""
    return scramble(value + np.uint64(kind)) >> np.uint64(32)


@dataclass
class GradeModel:
    """Weights of sorted features, and the thresholds between the grades."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(first) - 1)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return per_text(np.where(self.known[at] == found, self.weights[at], 0.0), first)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the probabilities of grades 1 and over, 2 and over, and so on."""
        return 1 - _sigmoid(self.thresholds[None, :] - scores[:, None])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _only(used: np.ndarray, known: np.ndarray, column: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features in use, and the texts' columns and bounds without the others."""
    keep = used[column]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return known[used], (np.cumsum(used) - 1)[column[keep]].astype(np.int32), kept[bounds]


def fit_grades(found: np.ndarray, first: np.ndarray, grades: np.ndarray, top: int) -> GradeModel:
    """Maximum likelihood with a penalty on the size of weights, by gradient steps scaled for each weight.

    ``top`` is the best grade. Without ratings every document gets the same
    grades with even chances.
    """
    known, at, n = np.unique(found, return_inverse=True, return_counts=True)
    known, column, bounds = _only(n >= MIN_RATED, known, at, first)
    weights, w_steps = np.zeros(len(known)), np.full(len(known), 1e-8)
    shares = np.array([(grades <= k).mean() if len(grades) else 0.5 for k in range(top)])
    cuts = np.log(np.clip(shares, 0.001, 0.999) / np.clip(1 - shares, 0.001, 0.999))
    free = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])  # the first cut, then the logs of the gaps
    f_steps = np.full(top, 1e-8)
    for epoch in range(EPOCHS if len(grades) else 0):
        if epoch and epoch % SETTLED == 0:  # most weights are zero by now, and stay so
            used = weights != 0
            known, column, bounds = _only(used, known, column, bounds)
            weights, w_steps = weights[used], w_steps[used]
        thresholds = free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = per_text(weights[column], bounds)
        upper = np.where(grades == top, 1.0, _sigmoid(edges[grades + 1] - scores))
        lower = np.where(grades == 0, 0.0, _sigmoid(edges[grades] - scores))
        p = np.maximum(upper - lower, 1e-9)
        by_text = upper + lower - 1
        slope = np.bincount(column, np.repeat(by_text, np.diff(bounds)), len(weights))
        by_cut = np.bincount(grades, upper * (1 - upper) / p, top + 1)[:top] - np.bincount(grades, lower * (1 - lower) / p, top + 1)[1:]
        by_free = np.concatenate([[by_cut.sum()], [np.exp(free[k]) * by_cut[k:].sum() for k in range(1, top)]])
        w_steps += slope**2
        f_steps += by_free**2
        step = 0.3 / np.sqrt(w_steps)
        moved = weights + step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        free += 0.1 * by_free / np.sqrt(f_steps)
    thresholds = free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])
    return GradeModel(known[weights != 0], weights[weights != 0], thresholds)


def learn(docs: DataFrame, ratings: DataFrame, grade: str, top: int, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """A model of ``grade``: SQL over the columns of ``ratings``, from 0 (worst) to ``top``, or null for no rating."""
    rated = ratings.select(F.col(id_col).alias("id"), F.expr(grade).cast("int").alias("grade")).where("id IS NOT NULL AND grade IS NOT NULL")
    rated = rated.groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(MAX_RATED)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rated), "id")
    texts = texts.withColumn("same", F.xxhash64("text")).dropDuplicates(["same"])  # copies count as one rating

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, folded = SpanHasher(), SpanHasher(fold_case=True)
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(0)):
                found, first = features(data, offsets, plain, folded)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(1)[row:end], lists], ["grade", "features"])

    table = texts.select("text", "grade").mapInArrow(extract, "grade int, features array<int>").toArrow()
    lists = table["features"].combine_chunks()
    grades = np.asarray(table["grade"].combine_chunks()).astype(np.int64)
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    first = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()).astype(np.int64))])
    return fit_grades(np.asarray(lists.flatten()).astype(np.int32).view(np.uint32), first, grades, top)


def _graded(column: pa.Array, model: GradeModel, plain: SpanHasher, folded: SpanHasher) -> np.ndarray:
    found = [model.at_least(model.scores(*features(data, offsets, plain, folded))) for _, _, data, offsets in chunks(column)]
    return np.concatenate(found) if found else np.zeros((0, len(model.thresholds)))


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``expected_grade``, ``tail_probability`` and ``selected``.

    The second is the probability of grade ``wanted`` or better; a document
    is selected if it is at least ``least``.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, folded = SpanHasher(), SpanHasher(fold_case=True)
        for batch in batches:
            at_least = _graded(batch.column(1), model, plain, folded)
            tail = at_least[:, wanted - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(at_least.sum(axis=1)), pa.array(tail), pa.array(tail >= least)], ["id", "expected_grade", "tail_probability", "selected"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"id {id_type}, expected_grade double, tail_probability double, selected boolean"
    return docs.select(id_col, text_col).mapInArrow(grade, fields).withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that ``grade_documents`` selects."""
    place = docs.columns.index(text_col)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, folded = SpanHasher(), SpanHasher(fold_case=True)
        for batch in batches:
            at_least = _graded(batch.column(place), model, plain, folded)
            yield batch.filter(pa.array(at_least[:, wanted - 1] >= least))

    return docs.mapInArrow(accept, docs.schema)
