"""More languages than one filter table holds. Each made-up language has syllables of its own."""

import random

from tracefold.llm import language_id, ngram_counts, quality_rules, tables


def _documents(spark, languages, texts, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(languages):
        own = random.Random(k)
        syllables = ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        for n in range(texts):
            words = ["".join(rng.choices(syllables, k=2)) for _ in range(40)]
            rows.append((k * texts + n, " ".join(words), f"x{k:02d}"))
    return spark.createDataFrame(rows, "doc_id int, text string, lang string")


def test_seventy_languages(spark):
    docs, others = _documents(spark, 70, 4, 1), _documents(spark, 70, 3, 2)
    known, filters = language_id.learn(docs)
    assert len(known) == 70 and len(filters) == 2
    found = language_id.predict(others, known, filters).join(others.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) == len(found) == 210
    numbers = ngram_counts.languages(docs)
    models = quality_rules.fit_models(docs, numbers)
    measured = tables.keep(quality_rules.measure(docs, models, numbers), "measures")
    assert len(models) == 70 and measured.select("slot").distinct().count() == 70
