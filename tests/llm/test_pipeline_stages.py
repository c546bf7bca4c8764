"""The stages of the corpus pipeline on small tables."""

import corpus_pipeline


def _texts(frame):
    return {row["doc_id"]: row["text"] for row in frame.collect()}


def _documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", "src", len(text or "")) for k, text in rows], "doc_id bigint, text string, lang string, source string, n_chars int")


def test_repeated_lines_stay_only_in_copies(spark):
    own = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared = [own(f"shared{k}x", 20) for k in range(6)]
    pages = [(k, "\n".join([own(f"page{k}x", 400), *shared])) for k in range(10)]
    mostly_shared = (10, "\n".join([*shared, "own words"]))
    copied = own("copied", 60)
    docs = _documents(spark, [*pages, mostly_shared, *((k, copied) for k in range(20, 32))])
    kept = _texts(corpus_pipeline.drop_boilerplate_lines(spark, docs, ""))
    assert all(kept[k] == own(f"page{k}x", 400) for k in range(10))
    assert kept[10] == "own words"
    assert all(kept[k] == copied for k in range(20, 32))


def test_stages_take_missing_and_repeated_ids(spark, scratch):
    own = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    item, long = own("item", 30), own("long", 600)
    rows = [(1, long), (1, long), (2, own("two", 50)), (2, item), (None, item), (None, own("none", 50)), (None, own("two", 50)), (3, None), (4, "")]
    docs = _documents(spark, rows)
    spark.createDataFrame([(k, 1, 0) for k in (1, 2, 3, 4)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = lambda frame: sorted(((row["doc_id"], row["text"]) for row in frame.collect()), key=str)

    assert corpus_pipeline.keep_good_documents(spark, docs, scratch).columns == docs.columns
    assert texts(corpus_pipeline.drop_boilerplate_lines(spark, docs, scratch)) == sorted(rows, key=str)
    distinct = [(1, long), (2, own("two", 50)), (2, item), (None, own("none", 50)), (3, None)]
    assert texts(corpus_pipeline.drop_near_duplicates(spark, docs, scratch)) == sorted(distinct, key=str)
    clean = [row for row in rows if row[1] != item]
    assert texts(corpus_pipeline.drop_leaked_benchmarks(spark, docs, scratch)) == sorted(clean, key=str)

    packed = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert sum(row["start"] == 0 for row in packed) == len(rows)
    assert len({(row["sequence_id"], row["offset"]) for row in packed}) == len(packed)
    assert sum(row["doc_id"] == 1 for row in packed) == 2 * -(-packed_tokens(packed, 1) // 1024)


def packed_tokens(packed, doc_id):
    return next(row["doc_tokens"] for row in packed if row["doc_id"] == doc_id)
