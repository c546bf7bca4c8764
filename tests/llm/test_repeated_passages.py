"""Repeated passages against a plain-Python search over all windows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tracefold.llm import jobs, substring_dedup
from tracefold.llm.word_index import WordIndex


def _plain(texts, size=substring_dedup.WINDOW):
    """Kept words of each text, and how many it had and lost."""
    split = [[word for word in re.split("[\x20\x09-\x0D]+", text or "") if word] for text in texts]
    seen = Counter(tuple(words[k : k + size]) for words in split for k in range(len(words) - size + 1))
    for words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if seen[tuple(words[k : k + size])] > 1:
                gone.update(range(k, k + size))
        yield " ".join(word for k, word in enumerate(words) if k not in gone), len(words), len(gone)


def _texts(seed):
    """Made-up texts that share passages, some with single words changed, some that repeat within themselves."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)] + ["é中", "]", "\U0001f600x"]
    common = [rng.choices(words, k=rng.choice([34, 35, 36, 60, 200])) for _ in range(12)]
    texts = [None, "", " \n ", "a " * 500, "a b c " * 40, " ".join(common[0]), " ".join(common[0])]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = list(rng.choice(common))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = rng.choice(words)
            parts += rng.choices(words, k=rng.choice([0, 1, 3, 50])) + passage
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    return texts


@pytest.mark.parametrize("limits", [None, (3000, 2000, 40)])
def test_same_as_plain_search(spark, monkeypatch, limits):
    if limits:
        for name, value in zip(("SHARD_WORDS", "TASK_WORDS", "SHORT_CODES"), limits):
            monkeypatch.setattr(substring_dedup, name, value)
    texts = _texts(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = {row["doc"]["doc_id"]: (row["doc"]["text"] or "", row["n_words"], row["n_removed"]) for row in substring_dedup.drop_repeated_passages(docs).collect()}
    assert found == dict(enumerate(_plain(texts)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    wanted = [(row["doc_id"], n, gone, hashlib.sha256(text.encode()).hexdigest()) for row, (text, n, gone) in zip(rows, _plain([row["text"] for row in rows]))]
    assert sorted(map(tuple, jobs.documents_without_repeated_passages(spark, tables).collect())) == sorted(wanted)


def test_matches_in_the_index():
    rng = np.random.default_rng(2)
    text = np.concatenate([[0], rng.integers(1, 4, 300), [0], rng.integers(1, 4, 300), [0]])
    index = WordIndex(text)
    plain = text.astype(np.uint8).tobytes()
    ends = np.array([k for k in range(20, 300)])
    found = index.matching_starts(text, ends, ends - 19)
    for end, start in zip(ends, found):
        lengths = [n for n in range(1, 20) if sum(plain.startswith(plain[end - n : end], k) for k in range(len(plain))) > 1]
        assert end - start == max(lengths)
