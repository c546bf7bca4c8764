"""Results on small inputs against plain Python, exact round trips and held-out texts."""

import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracefold.llm import (cutting_stock, decontamination, language_id, line_dedup, ngram_model, ordinal_grades, quality_rules, secret_scan,
                           simhash_dedup, tables, textbytes, tokens, warc_archives)
from tracefold.llm.components import connected_components

ODD_TEXTS = ["", "a", " a  bb\n\nccc ", "\n", "x\n", None, "é ß\tq", "  ", "tail\r\nlast"]


def test_words_and_lines_stay_within_their_text():
    data, offsets = textbytes.text_bytes(pa.array(ODD_TEXTS))
    starts, ends, first = textbytes.word_spans(data, offsets)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(first, first[1:])] == [(text or "").split() for text in ODD_TEXTS]
    starts, ends, first = textbytes.line_spans(data, offsets)
    lines = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [lines[a:b] for a, b in zip(first, first[1:])] == [(text or "").split("\n") for text in ODD_TEXTS]


def _plain_measures(text):
    """The counts of the quality rules, word by word."""
    split = lambda part: [word for word in re.split("[\x20\x09-\x0D]+", part) if word]
    words, lines = split(text), text.split("\n")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    again = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
    repeats = sum(bool(split(line)) and line in lines[:k] for k, line in enumerate(lines))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(again)]


def test_quality_counts_match_plain_python():
    rng = random.Random(9)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "é中", "\t", "$ x"], k=rng.randrange(9))) for _ in range(rng.randrange(12))) for _ in range(200)]
    texts += ODD_TEXTS + ["a b c d e f g h " * 3, "x\n\nx\n \n \nx"]
    data, offsets = textbytes.text_bytes(pa.array(texts))
    found = quality_rules.count_measures(data, offsets, textbytes.SpanHasher())
    for k, text in enumerate(texts):
        assert [int(found[name][k]) for name in quality_rules.MEASURES] == _plain_measures(text or ""), repr(text)


def test_ngram_probabilities_sum_to_one():
    rng = np.random.default_rng(3)
    keys, counts = np.unique(rng.integers(0, 5, (4000, 4)) @ (64 ** np.arange(3, -1, -1)), return_counts=True)
    levels = ngram_model.fit(keys, counts)
    for context in (keys[0] >> 6, 60 * 64 + 3, 63):
        assert np.exp(ngram_model.log_probability(levels, (context << 6) + np.arange(64))).sum() == pytest.approx(1, abs=1e-6)


def test_near_fingerprints_link_as_in_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in values[:40]:
        for _ in range(5):
            near = value
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                near ^= 1 << bit
            values.append(near)
    signed = [value - (1 << 64) if value >> 63 else value for value in set(values)]
    group = {v: v for v in signed}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                group[max(root(a), root(b))] = min(root(a), root(b))
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for block in (16_384, 4):  # the small block sends most keys through the comparison in parts
        found = {r["node"]: r["component"] for r in connected_components(simhash_dedup.links(frame, 3, block)).collect()}
        assert {v: found.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 101), (None, 3)], "a bigint, b bigint")
    assert {(r["node"], r["component"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(61)} | {(100, 100), (101, 100)}


def test_token_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    encode = tokens.Tokenizer()
    texts = ["", " ", "a", " a", "a ", "a  b", "It's the cat's.\n\n Next  line \n end", "é ß 中文 x", " x y z", "1234 ²³ $$$ <|endoftext|> a", "x\t\ty \n\n z", "don't  'll"]
    for text in texts:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_piece_gets_one_place_and_bins_are_full():
    rng = np.random.default_rng(1)
    demand = np.bincount(rng.integers(1, 65, 5000), minlength=65)
    patterns, times = cutting_stock.plan_bins(demand, 64)
    assert (times @ patterns == demand).all() and (patterns @ np.arange(65)).max() <= 64
    assert times.sum() <= 1.01 * (demand @ np.arange(65)) / 64 + 1


def test_edited_items_are_found(spark):
    words = [f"w{k}" for k in range(400)]
    item = words[100:130]
    edited = item[:9] + ["changed"] + item[10:20] + item[21:]
    texts = [" ".join(words[200:] + item), " ".join(words[200:] + edited + words[:50]), " ".join(words[200:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id int, text string"))
    scores = {row["doc_id"]: row["score"] for row in found.collect()}
    assert scores[0] == 1 and 0.8 < scores[1] < 1 and 2 not in scores


def test_edited_items_are_found_with_and_without_a_whole_copy(spark):
    item = [f"w{k}" for k in range(30)]
    edited = ["changed" if k % 5 == 4 else word for k, word in enumerate(item)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    for texts in ([edited], [edited, item], [edited, item[:12], item[10:22], item[18:]]):
        docs = spark.createDataFrame([(k, " ".join(["before", *text, "after"])) for k, text in enumerate(texts)], "doc_id int, text string")
        scores = {row["doc_id"]: row["score"] for row in decontamination.contaminated(docs, items).collect()}
        assert 0.6 < scores[0] < 0.8


def test_archives_round_trip_and_damage_is_reported(spark):
    # The damaged archives are made up for the test.
    payloads = [b"<p>" + str(k % 7).encode() * 50 for k in range(20)] + [b""]
    pages = spark.createDataFrame([(k, bytearray(p), f"http://a/{k}\n") for k, p in enumerate(payloads)], "id bigint, html binary, url string")
    marked = warc_archives.mark_revisits(pages, "id", "html")
    records = marked.select(F.col("id").cast("string").alias("record_id"), F.col("page.url").alias("uri"), "payload", F.col("refers_to").cast("string").alias("refers_to"))
    folder = tables.new_folder(spark, "archives")
    warc_archives.write_archives(records, folder, b"<p>0000000000000000000000000000", "2025-01-01T00:00:00Z")
    rows = {int(r["record_id"]): r for r in warc_archives.read_archives(spark, folder).collect()}
    for k, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert rows[k]["problem"] is None and rows[k]["payload_bytes"] == len(payload) and rows[k]["payload_digest"] == warc_archives.digest(payload)
        assert (rows[k]["record_type"], rows[k]["refers_to"]) == (("response", None) if first == k else ("revisit", str(first)))
        assert rows[k]["payload"] == (payload if first == k else None)

    import zstandard

    record = warc_archives.record_bytes("a", None, b"text", None, "2025-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    assert next(warc_archives.records_of(pack(record)))["problem"] is None
    assert "does not match" in next(warc_archives.records_of(pack(record.replace(b"text", b"tekt"))))["problem"]
    assert "announced" in next(warc_archives.records_of(pack(record + b"x")))["problem"]
    assert "cut off" in next(warc_archives.records_of(pack(record)[:-3]))["problem"]
    assert next(warc_archives.records_of(struct.pack("<I", 1) * 4))["problem"]


def test_line_runs_go_on_from_their_folder(spark):
    folder = tables.new_folder(spark, "runs")
    batch = lambda keys: spark.createDataFrame([(k, 1) for k in keys], "key bigint, docs bigint")
    runs = line_dedup.LineRuns(spark, folder, least_docs=3)
    for keys in ([1, 2, 2], [2, 3], [1, 1, 2]):
        runs.add(batch(keys))
    assert [len(level) for level in runs.levels] == [0, 1]
    again = line_dedup.LineRuns(spark, folder, least_docs=3, resume=True)
    again.add(batch([3, 3, 2]))
    assert {r["key"] for r in again.repeated().collect()} == {1, 2, 3}
    assert {r["key"]: r["docs"] for r in again.counts().collect()} == {1: 3, 2: 3, 3: 3}


def test_held_out_languages_and_grades(spark):
    rng = random.Random(2)
    vocabulary = {"en": "the and house water green under often".split(), "de": "der und haus wasser gruen unter oft nicht".split()}
    text = lambda lang, extra="": " ".join(rng.choices(vocabulary[lang], k=30)) + extra
    rows = [(k, text(lang, " vile" if k % 4 == 0 else ""), lang, 0 if k % 4 == 0 else 1) for k in range(400) for lang in [("en", "de")[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, grade int")
    learned, held_out = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    found = language_id.predict(held_out, *language_id.learn(learned)).join(docs, "doc_id")
    assert found.where("lang <> lang_pred").count() == 0
    model = ordinal_grades.learn(docs, learned.select("doc_id", "grade"), "grade", 1)
    graded = ordinal_grades.grade_documents(held_out, model, 1).join(docs, "doc_id")
    assert graded.where("selected <> (grade = 1)").count() == 0


def test_assigned_values_are_candidates(spark):
    # The passwords are made up for the test.
    text = "password=abc!d.e, then PWD: hunter and secret = \"three short words\" (token='x@1'). The key is here; id 0123456789abcdef."
    docs = spark.createDataFrame([(1, text, "src")], "doc_id int, text string, source string")
    found = [row["candidate"] for row in secret_scan.find_candidates(docs).orderBy("place").collect()]
    assert found == ["abc!d.e", "hunter", "three short words", "x@1", "0123456789abcdef"]


def test_dictionary_words_come_from_whole_texts(spark):
    # The texts are made up for the test; no word of the candidate stands near one.
    rows = [(k, "a garden behind the house " + "- " * 100, "src") for k in range(5)] + [(9, "see /garden-house-2024 now", "src")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    described = secret_scan.describe(secret_scan.find_candidates(docs), docs)
    assert [(row["candidate"], row["covered"]) for row in described.collect()] == [("/garden-house-2024", 11 / 18)]


def test_secrets_are_told_from_other_strings(spark):
    # The keys and numbers are made up for the test.
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(k, f"some words token {key()} and more text" if k % 2 else f"order number {rng.randrange(10**15, 10**16)} was sent today", "src") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    described = secret_scan.describe(secret_scan.find_candidates(docs), docs)
    labelled = described.withColumn("label", F.col("id") % 2)
    scored = secret_scan.classify(described.where("id >= 200"), secret_scan.train(labelled.where("id < 200")))
    assert scored.count() == 100 and scored.where("is_secret <> (id % 2 = 1)").count() == 0
