"""The text operators applied to whole tables.

Each job takes a session and the folder of the input tables (``documents``,
``pages``, ``labels``, ``benchmark``) and returns its result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import decontamination, language_id, line_dedup, ngram_counts, ordinal_grades, packing, quality_rules, simhash_dedup, substring_dedup, tables, target_resampling, vector_codes, warc_archives


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject each document by its counts and its perplexity under its language's model."""
    docs = tables.read(spark, tables_dir, "documents")
    known = ngram_counts.languages(docs)
    models = quality_rules.fit_models(docs, known)
    measured = tables.keep(quality_rules.measure(docs, models, known), "text-measures")
    return quality_rules.judge(measured).drop("slot", "log_spelling")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each document; one in five takes no part in learning (``held_out``)."""
    docs = tables.read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known, table = language_id.learn(docs.where(~held_out))
    return language_id.predict(docs, known, table).withColumn("held_out", held_out)


# Toxic documents are worst, then poor ones; a null mark is no complaint.
RATING = "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END"
GOOD = 2


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade each document as toxic (0), poor (1) or good (2), learned from the rated ones, and select the good."""
    docs = tables.read(spark, tables_dir, "documents")
    model = ordinal_grades.learn(docs, tables.read(spark, tables_dir, "labels"), RATING, GOOD)
    return ordinal_grades.grade_documents(docs, model, GOOD)


REPEATED = 10  # documents that hold a line before it counts as boilerplate


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in ten documents or more; what stays of each text is given by its SHA-256."""
    docs = tables.read(spark, tables_dir, "documents")
    kept = line_dedup.drop_repeated_lines(docs, REPEATED)
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and name its group of near duplicates."""
    return simhash_dedup.near_duplicates(tables.read(spark, tables_dir, "documents"), shingle=3, distance=3)


PAGE_URN = "urn:x-page:"


def _urn(page_id: str) -> Column:
    return F.concat(F.lit(PAGE_URN), F.col(page_id).cast("string"))


def _page(urn: str) -> Column:
    return F.replace(F.col(urn), F.lit(PAGE_URN), F.lit("")).cast("bigint")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, then read the archives back and report each record."""
    pages = tables.read(spark, tables_dir, "pages")
    folder = tables.new_folder(spark, "web-archives")
    marked = warc_archives.mark_revisits(pages, "page_id", "html")
    records = marked.select(_urn("id").alias("record_id"), F.col("page.url").alias("uri"), "payload", _urn("refers_to").alias("refers_to"))
    dictionary = warc_archives.train_dictionary(pages, "html")
    warc_archives.write_archives(records, folder, dictionary, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    read = warc_archives.read_archives(spark, folder, with_payload=False)
    return read.select(_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page("refers_to").alias("refers_to"), "target_uri", "problem")


SEQUENCE_TOKENS = 1024


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences; each piece is given by the CRC-32 of its ids."""
    pieces = packing.cut_documents(tables.read(spark, tables_dir, "documents"), SEQUENCE_TOKENS)
    digests = pieces.select("id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(tables.keep(digests, "document-pieces"), SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the documents that hold benchmark items, word for word or edited."""
    return decontamination.contaminated(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every run of 35 words that occurs twice; what stays of each text is given by its SHA-256."""
    kept = substring_dedup.drop_repeated_passages(tables.read(spark, tables_dir, "documents"))
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return kept.select("doc.doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256"))


def documents_like_the_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are like the benchmark's most often."""
    docs, target = (tables.read(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return target_resampling.resample(docs, target, percent=10, seed=2024)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress each embedding to sixteen bytes, and report what that loses, also by label."""
    codes, codebooks = vector_codes.compress(tables.read(spark, tables_dir, "embeddings"))
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
