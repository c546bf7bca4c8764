"""Fingerprints of trace bodies.

The default fingerprint is the signed 32-bit Java ``String.hashCode``:
``h = 31 * h + unit`` over the UTF-16 code units of the text, wrapping at 32
bits. Nothing is normalised, so level, line numbers and line endings all count.
It is evaluated inside the JVM through Spark's ``reflect`` function, which runs
the JDK's own implementation and therefore matches Java producers exactly.

``reflect`` is non-deterministic to Catalyst: filters do not cross it and it may
not sit inside an aggregate call. Callers project the fingerprint into a column
first and filter before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(text: Column) -> Column:
    """Signed 32-bit Java string hash of ``text``; null stays null."""
    hashed = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int")
    return F.when(text.isNotNull(), hashed)


def xxhash64_fingerprint(text: Column) -> Column:
    """XXH64 (seed 42) of the UTF-8 bytes of ``text`` as a signed 64-bit integer.

    A 32-bit hash has even odds of one collision by about 77,000 distinct bodies;
    this one makes dictionary collisions rare at any realistic size. Spark's
    ``xxhash64`` uses seed 42 and hashes strings as UTF-8.
    """
    return F.when(text.isNotNull(), F.xxhash64(text))
