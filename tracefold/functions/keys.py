"""Layout of the key-value store.

Both collections share one key space and are told apart by prefix:

* occurrence index: ``log:<date_key>`` -> decimal fingerprint. The date key keeps
  its ``[`` and has no closing bracket, e.g. ``log:[2025-06-02 09:30:39,835``.
* trace dictionary: ``hashes:<fingerprint>`` -> body.

The reports select a collection with the globs ``log*`` and ``hashes*`` (no
colon), so ``hashes_version`` counts as a dictionary key there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCCURRENCE_PREFIX = "log:"
DICTIONARY_PREFIX = "hashes:"
# Prefix that the timeline removes from a key before it parses the date.
OCCURRENCE_DATE_PREFIX = "log:["
# Collection names and the key prefixes that the reports select them by.
COLLECTION_PREFIXES = {"log": "log", "hashes": "hashes"}


def collection_of(key: Column) -> Column:
    """``'log'``, ``'hashes'`` or ``'other'``, by case-sensitive key prefix."""
    return (
        F.when(key.startswith(COLLECTION_PREFIXES["log"]), F.lit("log"))
        .when(key.startswith(COLLECTION_PREFIXES["hashes"]), F.lit("hashes"))
        .otherwise(F.lit("other"))
    )


def occurrence_key(date_key: Column) -> Column:
    return F.concat(F.lit(OCCURRENCE_PREFIX), date_key)


def dictionary_key(fingerprint: Column) -> Column:
    return F.concat(F.lit(DICTIONARY_PREFIX), fingerprint.cast("string"))


def key_date_text(key: Column) -> Column:
    """The date text that the timeline reads from an occurrence's store key."""
    return F.replace(key, F.lit(OCCURRENCE_DATE_PREFIX), F.lit(""))
