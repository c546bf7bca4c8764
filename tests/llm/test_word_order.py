"""The word pair model tells texts from the same words in no order, however its pairs are dealt. The languages are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracefold.llm import ngram_counts, quality_rules, tables, word_model


def _texts(texts, seed):
    """Texts in which each word is followed by one of four others."""
    own, rng = random.Random(1), random.Random(seed)
    words = ["".join(own.choices("abcdefghijklmnop", k=own.randint(3, 8))) for _ in range(600)]
    after = {word: own.choices(words, k=4) for word in words}
    for _ in range(texts):
        text = [rng.choice(words)]
        while len(text) < 80:
            text.append(rng.choice(after[text[-1]]))
        yield text


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, " ".join(words), "x") for k, words in enumerate(_texts(400, 2))]
    for k, words in enumerate(_texts(20, 3)):
        random.Random(k).shuffle(words)
        rows.append((1000 + k, " ".join(words), "x"))
    return spark.createDataFrame(rows, "doc_id int, text string, lang string").repartition(3)


def _measured(docs):
    known = ngram_counts.languages(docs)
    return tables.keep(quality_rules.measure(docs, quality_rules.fit_models(docs, known), known), "measures")


def test_words_in_no_order_are_rejected(docs):
    judged = quality_rules.judge(_measured(docs)).groupBy((F.col("doc_id") >= 1000).alias("shuffled")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {row["shuffled"]: row["kept"] for row in judged.collect()}
    assert kept[True] <= 0.1 and kept[False] >= 0.9


def test_shards_do_not_change_the_result(docs, monkeypatch):
    one = {row["doc_id"]: row["log_perplexity"] for row in _measured(docs).collect()}
    monkeypatch.setattr(word_model, "SHARD_WORDS", 5000)
    monkeypatch.setattr(word_model, "TASKS", 3)
    many = {row["doc_id"]: row["log_perplexity"] for row in _measured(docs).collect()}
    assert one.keys() == many.keys() and len(one) == 420
    assert np.mean([abs(one[k] - many[k]) for k in one]) < 0.05


def test_pair_costs_match_plain_python():
    """Pairs after two first words, in three texts; each text is judged by the counts of the others."""
    pairs = [(1, 5, 0, 2), (1, 5, 1, 1), (1, 6, 1, 1), (2, 5, 2, 3)]  # first word, second word, text, how often
    keys = np.array([a << word_model.SECOND_BITS | b for a, b, _, _ in pairs], np.uint64)
    texts, n = (np.array([pair[k] for pair in pairs], np.int64) for k in (2, 3))
    layout = word_model.Layout(1, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    counted = word_model.count_pairs(((keys[k : k + 1], n[k : k + 1]) for k in range(4)), layout)
    found = word_model.pair_costs(counted, keys, texts, n, np.full(4, 3.0))
    taken = [0, 0.5, 0.75, 0.9]
    spelled, freed = np.exp(-3.0), (taken[3] + taken[1]) / 4
    expected = [(1 - taken[1]) / 2 + freed * spelled, (2 - taken[2]) / 2 + freed * spelled, freed * spelled, spelled]
    assert np.exp(-found) == pytest.approx(expected)
