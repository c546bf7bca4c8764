"""Find secrets in texts, and tell them from harmless strings with a random forest.

Candidates are long runs of key characters with a digit, and whatever value
follows a credential word and an equals sign or colon. The forest sees their
length, how often the kind of character changes, how much of them dictionary
words cover, where the text comes from, and the words next to them. It learns
from findings that were labelled before.

Everything is built from DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables

KEY_LIKE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"
CREDENTIAL = "(?i:password|passwd|passphrase|passcode|pwd|pass|secret|token|key|credentials?|auth)[\"']?\\s{0,2}[=:]\\s{0,2}"
# The short look back for a sign comes first, as it rules out most places quickly.
QUOTED = f"(?<=[\"'])(?<={CREDENTIAL}[\"'])[^\"'\\n]+"
BARE = f"(?<=[=:]\\s{{0,2}})(?<={CREDENTIAL})[^\\s\"']*[^\\s\"'.,;)\\]}}>]"
CANDIDATE = f"{QUOTED}|{BARE}|{KEY_LIKE}"
NEAR = 60  # characters kept on either side
DICTIONARY_TEXTS = 5  # texts in which a word must occur to count as a dictionary word
MAX_LABELLED = 50_000  # findings the forest learns from: those with the smallest hashes
NUMBERS = ["length", "changes", "digits", "capitals", "covered"]
WORDS = ["path", "word_before", "mark_before", "word_after"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``id``, ``path``, ``place`` (from 0 on), ``candidate``, ``before`` and ``after``; one row each time one occurs.

    A null text has none, a null path is empty.
    """
    text = F.col(text_col)
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                       F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("found"), text.alias("text"))
    read = read.where(F.size("found") > 0).withColumn("between", F.split("text", CANDIDATE, -1))
    # Neighbours are cut short before the rows are made, so that no row carries the text.
    before = F.transform(F.slice("between", 1, F.size("found")), lambda part: F.right(part, F.lit(NEAR)))
    after = F.transform(F.slice("between", 2, F.size("found")), lambda part: F.left(part, F.lit(NEAR)))
    around = F.arrays_zip(F.col("found").alias("candidate"), before.alias("before"), after.alias("after"))
    return read.select("id", "path", F.posexplode(around).alias("place", "row")).select("id", "path", "place", "row.*")


def _count(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern))


def describe(findings: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the features of ``NUMBERS`` and ``WORDS``; the dictionary is made of the whole texts of ``docs``."""
    kinds = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
    changes = _count("|".join(f"{kind}(?!{kind}|$)" for kind in kinds))
    rows = findings.withColumns({
        "length": F.length("candidate").cast("double"),
        "changes": changes / F.length("candidate"),
        "digits": _count("[0-9]") / F.length("candidate"),
        "capitals": _count("[A-Z]") / F.length("candidate"),
        "word_before": F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1)),
        "mark_before": F.regexp_extract("before", r"(\S?\s?[^\p{L}\s]?)$", 1),
        "word_after": F.lower(F.regexp_extract("after", r"^\P{L}*(\p{L}+)", 1)),
    })
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit("[a-z]{3,}"), 0))).alias("word"))
    dictionary = words.groupBy("word").count().where(F.col("count") >= DICTIONARY_TEXTS).select("word")
    parts = findings.select("candidate").distinct().withColumn("word", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0)))
    covered = parts.join(dictionary, "word", "left_semi").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
    rows = rows.join(tables.keep(covered, "covered-candidates"), "candidate", "left")
    return rows.withColumn("covered", F.coalesce("letters", F.lit(0)) / F.col("length")).drop("letters")


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel:
    """A forest from described findings with a ``label``, 1 for a secret and 0 for none."""
    sample = labelled.where("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))
    sample = sample.orderBy(F.xxhash64("id", "place"), "id", "place").limit(MAX_LABELLED)
    hasher = FeatureHasher(inputCols=WORDS, outputCol="words", numFeatures=256)
    both = VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.3")
    return Pipeline(stages=[hasher, both, forest]).fit(sample)


def classify(described: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """``id``, ``path``, ``place``, ``candidate``, ``probability`` of a secret, and ``is_secret`` from ``least`` on."""
    scored = model.transform(described).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("id", "path", "place", "candidate", "probability", (F.col("probability") >= least).alias("is_secret"))
