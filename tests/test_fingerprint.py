from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracefold.functions.fingerprint import java_string_hash, xxhash64_fingerprint

VECTORS = [("", 0), ("a", 97), ("Aa", 2112), ("BB", 2112), ("polygenelubricants", -2147483648), ("é", 233), ("😀", 1772899)]


def java_hash_py(text: str) -> int:
    """Plain-Python fold over UTF-16 code units, the definition of the Java string hash."""
    data = text.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_vectors(spark):
    df = spark.createDataFrame(VECTORS + [(None, None)], "body string, expected int")
    rows = df.select(java_string_hash(F.col("body")).alias("h"), "expected").collect()
    assert all(r["h"] == r["expected"] for r in rows)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=200), min_size=1, max_size=20))
def test_matches_utf16_fold(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r["h"] for r in df.select(java_string_hash(F.col("body")).alias("h")).collect()]
    assert got == [java_hash_py(t) for t in texts]


def test_xxhash64_seed_42_of_utf8(spark):
    import xxhash

    texts = ["", "boom", "é😀\r\n"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "body string")
    got = [r["h"] for r in df.select(xxhash64_fingerprint(F.col("body")).alias("h")).collect()]
    want = [xxhash.xxh64_intdigest(t.encode("utf-8"), seed=42) for t in texts]
    want = [w - (1 << 64) if w >= (1 << 63) else w for w in want]
    assert got == want + [None]
