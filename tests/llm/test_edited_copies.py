"""Copies of benchmark items with one word in five changed are found without a whole copy beside them. The changed words are made up."""

import os
import random

from pyspark.sql import functions as F

from tracefold.llm import decontamination


def test_recall_of_edited_copies(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    rng, docs = random.Random(6), read("documents").select("doc_id", "text")
    items = [row for row in read("benchmark").dropDuplicates(["text"]).collect() if len((row["text"] or "").split()) >= 15]
    whole = decontamination.contaminated(docs, read("benchmark")).select("doc_id").distinct()
    clean = docs.join(whole, "doc_id", "left_anti")
    copies = []
    for k, row in enumerate(items):
        words = row["text"].split()
        for at in rng.sample(range(len(words)), len(words) // 5):
            words[at] = f"made{rng.randrange(10**6)}up"
        copies.append((-1 - k, " ".join(words)))
    edited = spark.createDataFrame(copies, "doc_id bigint, text string")
    found = decontamination.contaminated(clean.unionByName(edited), read("benchmark"))
    hits = {(row["doc_id"], row["item_id"]) for row in found.where("doc_id < 0").collect()}
    assert sum((-1 - k, row["item_id"]) in hits for k, row in enumerate(items)) >= 0.9 * len(items)
    assert found.where(F.col("doc_id") >= 0).count() <= 0.001 * docs.count()
