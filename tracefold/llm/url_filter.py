"""Judge URLs by a few site rules, and by a long list of URLs.

The list can be too long to send to every task, and few URLs are on it. So
URLs are first held against a blocked Bloom filter of the list: rows of 256
bits, of which a URL's hash picks one row and four bits. Only possible hits go
on to an exact join with the list, which removes the false ones.

Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.llm import tables

KEYS_PER_BLOCK = 24  # about ten bits for each URL: one in a hundred others passes
WORDS = 4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    return F.regexp_replace(url, "(?s)^.*?://", "")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A to Z in lower case; else empty."""
    host = F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), CAPITALS, SMALL)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), host), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; else empty."""
    path = F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), path), F.lit(""))


def canonical(url: Column) -> Column:
    """Host and path without ``www.``, query, fragment and closing slashes; null for a URL without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", "")))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does. Of equal lengths the longer host wins."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _bits(url: str) -> list[Column]:
    """One bit in each word of the URL's row."""
    mixed = F.xxhash64(F.col(url), F.lit(1))
    places = [F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """``block`` and its words, for the ``canonical`` URLs of the list."""
    block = F.pmod(F.xxhash64("canonical"), F.lit(blocks)).alias("block")
    bits = [bit.alias(f"bit{k}") for k, bit in enumerate(_bits("canonical"))]
    return listed.select(block, *bits).groupBy("block").agg(*(F.bit_or(f"bit{k}").alias(f"word{k}") for k in range(WORDS)))


def judge(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", listed_url_col: str = "url") -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule decides where one fits. Otherwise a URL is blocked if it is on the
    list, compared in its canonical form. A null URL, or one without a host,
    is never on the list. Repeats on the list do not matter.
    """
    # Both tables are kept, so that the joins can split a URL that many pages share.
    known = tables.keep(listed.select(canonical(F.col(listed_url_col)).alias("canonical")).where("canonical IS NOT NULL").distinct(), "listed-urls")
    blocks = known.count() // KEYS_PER_BLOCK + 1
    rows = tables.keep(bloom_filter(known, blocks), "url-filter")

    url = F.col("url")
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    read = read.select("id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("canonical"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    read = read.withColumn("rule", rule).withColumn("verdict", verdict)
    settled = read.where("verdict IS NOT NULL OR canonical IS NULL")
    open_ = read.where("verdict IS NULL AND canonical IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("canonical"), F.lit(blocks)))
    passed = F.lit(True)
    for k, bit in enumerate(_bits("canonical")):
        passed &= F.col(f"word{k}").bitwiseAND(bit) != 0
    tested = open_.join(rows, "block", "left").withColumn("possible", F.coalesce(passed, F.lit(False)))
    hits = tested.where("possible").join(known.withColumn("listed", F.lit(True)), "canonical", "left")
    hits = hits.withColumn("verdict", F.when(F.col("listed"), "block"))
    columns = [F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")]
    return settled.select(*columns).unionByName(tested.where("NOT possible").select(*columns)).unionByName(hits.select(*columns))
