"""Draws towards a target against the same rule in plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracefold.llm import jobs, target_resampling


def _features(text, longest):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [word for word in re.split("[\x00-\x2F\x3A-\x60\x7B-\x7F]+", small) if word]
    runs = [" ".join(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10000 for run in runs)


def _plain(docs, target, percent, seed, longest=1):
    docs = [(doc, *_features(text, longest)) for doc, text in docs]
    source, wanted = Counter(), Counter()
    for _, _, found in docs:
        source.update(found)
    for text in target:
        wanted.update(_features(text, longest)[1])
    s, t = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in range(10000)]
    rows = []
    for doc, n_words, found in docs:
        weight = sum(gain[b] * n for b, n in found.items())
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words >= 20])
    drawn = sorted((row for row in rows if row[5]), key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(drawn[: len(drawn) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()
    wanted = _plain([(row["doc_id"], row["text"]) for row in read("documents")], [row["text"] for row in read("benchmark")], 10, 2024)
    assert sorted(map(tuple, jobs.documents_like_the_benchmark(spark, tables).collect()), key=str) == wanted


TEXTS = [None, "", "One two, THREE é" * 9, "x" * 5000 + " y" * 30, "one two " * 15, "one two " * 15, "- " * 50] + [f"w{k % 7} one w{k % 3} " * 12 for k in range(60)]


@pytest.mark.parametrize("percent", [0, 1, 35, 100])
def test_odd_rows_and_word_pairs(spark, percent):
    docs = list(enumerate(TEXTS))
    frame = spark.createDataFrame(docs, "doc_id int, text string").withColumns({name: F.lit("x") for name in ("row", "score", "doc", "rank")})
    target = spark.createDataFrame([("one two",), (None,), ("w3 one",)], "text string")
    found = target_resampling.resample(frame, target, percent, seed=5, longest=2)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(docs, ["one two", None, "w3 one"], percent, 5, 2)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20)] * 3 + [(1, "a b " * 20)] * 5, "doc_id int, text string")
    found = target_resampling.resample(docs, docs.select("text"), 50).collect()
    assert len(found) == 8 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4]
    assert target_resampling.resample(docs.limit(0), docs, 50).count() == 0
    assert target_resampling.resample(docs, docs.limit(0), 100).where("rank IS NULL").count() == 0


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    scored = spark.range(5000).select((F.col("id") % 50).alias("score"), F.col("id"), F.col("id").alias("row"))
    order = [F.desc("score"), F.asc("id")]
    for drawn in (1, 777, 4999, 5000):
        found = [row["id"] for row in target_resampling._cutoff(scored, order, 5000, drawn, 1e-9).collect()]
        assert sorted(found) == sorted(sorted(range(5000), key=lambda k: (-(k % 50), k))[:drawn])
