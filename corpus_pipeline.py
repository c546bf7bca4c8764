"""Clean a corpus of documents and pack it for training.

``STAGES`` lists the stages in order. Each takes the session, the documents
that its predecessor kept and the folder of the other tables. All but the last
return documents with the same columns; the last returns packed token pieces.
``run`` applies them to the ``documents`` table. Between stages the documents
are written to the shared state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import decontamination, jobs, line_dedup, ordinal_grades, packing, simhash_dedup, tables


# Tasks get this many texts at a time, so that those under way take little memory beside Spark's own.
TEXTS_AT_ONCE = 1000


def _few_at_once(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the grading model finds toxic or poor."""
    _few_at_once(spark)
    model = ordinal_grades.learn(docs, tables.read(spark, sf_dir, "labels"), jobs.RATING, jobs.GOOD)
    return ordinal_grades.accepted(docs, model, jobs.GOOD)


def _groups(docs: DataFrame) -> DataFrame:
    """Each row's ``doc`` and its group of near duplicates; both are structs that begin with the ids, missing ones last."""
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text").alias("hash")).alias("doc")
    found = simhash_dedup.near_duplicates(docs.select(doc, "text"), shingle=3, distance=3, id_col="doc")
    return found.select("doc", F.col("component_id").alias("group"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that many documents hold. Near duplicates, of which the next stage keeps one, count once."""
    _few_at_once(spark)
    groups = _groups(docs).select(F.col("doc.hash").alias("doc"), "group").distinct()
    kept = line_dedup.drop_repeated_lines(docs, jobs.REPEATED, groups).select("doc.*")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


# Below, the rows to drop are stored before they are joined. Their size is then
# known, and while they are few, Spark sends them to the texts and not the texts to them.


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; one without an id only if none has one."""
    _few_at_once(spark)
    groups = tables.keep(_groups(docs), "document-groups")
    hashed = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    copies = tables.keep(groups.where("doc <> group").select(F.col("doc.hash").alias("row_hash")).distinct(), "near-copies")
    repeated = groups.where("doc = group").groupBy(F.col("doc.hash").alias("row_hash")).count().where("count > 1").select("row_hash")
    repeated = tables.keep(repeated, "repeated-rows")
    left = hashed.join(copies, "row_hash", "left_anti")
    once = left.join(repeated, "row_hash", "left_anti").unionByName(left.join(repeated, "row_hash", "left_semi").dropDuplicates(["row_hash"]))
    return once.select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; they are known by their text, as ids can be missing or repeated."""
    _few_at_once(spark)
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    leaks = decontamination.contaminated(hashed, tables.read(spark, sf_dir, "benchmark"), id_col="text_hash").select("text_hash").distinct()
    return hashed.join(tables.keep(leaks, "leaked-texts"), "text_hash", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences. A document without an id keeps its pieces, also without one."""
    _few_at_once(spark)
    cut = packing.cut_documents(docs, jobs.SEQUENCE_TOKENS).withColumn("piece", F.monotonically_increasing_id())
    pieces = tables.keep(cut, "document-pieces")
    placed = packing.pack(pieces.select("piece", "id", "start", "length"), jobs.SEQUENCE_TOKENS)
    places = tables.keep(placed.select("piece", "sequence_id", "offset"), "piece-places")
    return pieces.join(places, "piece").drop("piece").withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
