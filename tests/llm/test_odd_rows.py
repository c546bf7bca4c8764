"""Every operator takes empty tables and odd rows: nulls, empty and very long texts, repeats, and clashing column names."""

import pytest
from pyspark.sql import functions as F

from tracefold.llm import (decontamination, language_id, line_dedup, ngram_counts, ordinal_grades, packing, quality_rules,
                           secret_scan, simhash_dedup, tables, url_filter, warc_archives)

LONG = "the cat sat on the mat and looked at the old dog " * 3000
ROWS = [
    (1, None, "en"), (2, "", None), (3, " \n\t ", "en"), (4, LONG, "en"), (5, "der Hund und die Katze sind im Haus", "de"),
    (6, "der Hund und die Katze sind im Haus", "de"), (6, "der Hund und die Katze sind im Haus", "de"), (7, "中文 \U0001f600 é", "zh"), (None, "no id here", None),
]
IDS = [None, 1, 2, 3, 4, 5, 6, 6, 7]


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(spark, request):
    frame = spark.createDataFrame(ROWS if request.param == "rows" else [], "doc_id bigint, text string, lang string")
    clashing = ("id", "doc", "key", "run", "row", "fingerprint", "length", "source", "url")
    return frame.withColumns({name: F.lit("x") for name in clashing})


def ids(frame, name="doc_id"):
    return sorted((row[name] for row in frame.select(name).collect()), key=lambda x: (x is not None, x))


def expected(docs):
    return IDS if docs.count() else []


def test_quality_rules(docs):
    known = ngram_counts.languages(docs)
    measured = tables.keep(quality_rules.measure(docs, quality_rules.fit_models(docs, known), known), "measures")
    assert ids(quality_rules.judge(measured)) == expected(docs)


def test_language(docs):
    found = language_id.predict(docs, *language_id.learn(docs))
    assert ids(found) == expected(docs)
    by_id = {row["doc_id"]: row["lang_pred"] for row in found.collect()}
    if by_id:
        assert [by_id[k] for k in (1, 2, 3)] == ["und"] * 3 and by_id[5] == "de" and by_id[7] in ("de", "en", "zh")


def test_grades(docs):
    ratings = docs.select("doc_id", F.lit(1).alias("quality"), F.lit("x").alias("text"))
    model = ordinal_grades.learn(docs, ratings, "quality", 2)
    assert ids(ordinal_grades.grade_documents(docs, model, 2)) == expected(docs)
    assert ordinal_grades.accepted(docs, model, 1, 0.0).columns == docs.columns


def test_lines(docs):
    found = line_dedup.drop_repeated_lines(docs, 3, batches=2)
    assert ids(found.select("doc.*")) == expected(docs)
    by_id = {row["doc"]["doc_id"]: (row["doc"]["text"], row["n_lines"], row["n_dropped"]) for row in found.collect()}
    if by_id:
        assert by_id[1] == (None, 1, 0) and by_id[2] == ("", 1, 0) and by_id[3] == (" \n\t ", 2, 0) and by_id[6] == ("", 1, 1)


def test_near_duplicates(docs):
    found = simhash_dedup.near_duplicates(docs)
    assert ids(found) == expected(docs)
    by_id = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in found.collect()}
    if by_id:
        assert by_id[1] == by_id[2] == by_id[3] == ("0" * 16, 1) and by_id[6][1] == 5


def test_packing(docs):
    pieces = tables.keep(packing.cut_documents(docs, 64), "pieces")
    packed = packing.pack(pieces, 64)
    assert sorted(set(ids(packed, "id")), key=str) == sorted(set(expected(docs)), key=str)
    assert packed.count() == pieces.count()


def test_decontamination(spark, docs):
    items = spark.createDataFrame([(1, None), (2, "one two"), (3, "und die Katze sind"), (3, "und die Katze sind"), (4, "")], "item_id int, text string")
    found = decontamination.contaminated(docs, items)
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == ({(5, 3), (6, 3)} if docs.count() else set())
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_archives(spark, docs):
    marked = warc_archives.mark_revisits(docs, "doc_id", "text")
    urn = lambda name: F.concat(F.lit("urn:x:"), F.coalesce(F.col(name).cast("string"), F.lit("none")))
    refers_to = F.when(F.col("refers_to").isNotNull(), urn("refers_to"))
    records = marked.select(urn("id").alias("record_id"), F.col("page.url").alias("uri"), "payload", refers_to.alias("refers_to"))
    folder = tables.new_folder(spark, "archives")
    warc_archives.write_archives(records, folder, b"", "2025-01-01T00:00:00Z")
    read = warc_archives.read_archives(spark, folder)
    assert read.count() == len(expected(docs)) and read.where("problem IS NOT NULL").count() == 0


def test_urls(docs):
    pages = docs.withColumn("url", F.concat(F.lit("http://A.org/"), F.col("text")))
    judged = url_filter.judge(pages, pages.where("doc_id IN (2, 5)"), [url_filter.Rule("allow", "b.org", "/")], id_col="doc_id")
    assert ids(judged) == expected(docs)
    by_id = {row["doc_id"]: (row["host"], row["verdict"]) for row in judged.collect()}
    if by_id:
        assert by_id[1] == ("", "allow") and by_id[2] == ("a.org", "block") and by_id[6] == ("a.org", "block") and by_id[7] == ("a.org", "allow")


def test_secrets(docs):
    described = secret_scan.describe(secret_scan.find_candidates(docs), docs)
    assert described.count() == 0
