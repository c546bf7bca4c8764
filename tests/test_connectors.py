"""Connectors against a folder, a stand-in for Redis, and broker-shaped rows, all made up for the tests."""

import pathlib
import zipfile

import pytest

from tracefold.operators import messages
from tracefold.sources import broker, kv


@pytest.fixture(scope="module")
def redis_folder(spark, tmp_path_factory):
    """Makes the stand-in for the ``redis`` package importable in every task; the folder of its servers."""
    package = tmp_path_factory.mktemp("package") / "redis.zip"
    code = (pathlib.Path(__file__).parent / "redis_stand_in.py").read_text()
    with zipfile.ZipFile(package, "w") as out:
        out.writestr("redis/__init__.py", code)
        out.writestr("redis/cluster.py", "from redis import RedisCluster\n")
    spark.sparkContext.addPyFile(str(package))
    return tmp_path_factory.mktemp("servers")


@pytest.fixture(params=["folder", "server", "cluster"])
def store(spark, scratch, redis_folder, request):
    if request.param == "folder":
        return kv.FolderStore(spark, f"{scratch}/kv")
    names = ["a"] if request.param == "server" else ["a", "b", "c"]
    nodes = [redis_folder / f"{request.param}-{name}" for name in names]
    for node in nodes:
        node.mkdir()
    return kv.RedisStore(spark, [f"{node}:6379" for node in nodes], cluster=len(nodes) > 1, splits=3, chunk_size=2)


def test_upsert_delete_and_read_by_prefix(spark, store):
    frame = lambda *rows: spark.createDataFrame(rows, "key string, value string")
    store.upsert(frame(("log:[a", "1"), ("log:[b*", "2"), ("hashes:1", " ERROR é😀\n"), ("logins:1", "x"), ("gone", None), ("log:[a", "1")))
    store.upsert(frame(("log:[a", "3"), ("lo", "")))
    store.delete(frame(("log:[b*", ""), ("never there", "")))
    assert dict(store.read().collect()) == {"log:[a": "3", "hashes:1": " ERROR é😀\n", "logins:1": "x", "lo": ""}
    assert sorted(store.read("log").collect()) == [("log:[a", "3"), ("logins:1", "x")]
    assert store.read("log:[b*").count() == store.read("?").count() == 0


def test_cluster_nodes_are_read_by_many_tasks(spark, redis_folder):
    nodes = [redis_folder / name for name in ("x", "y")]
    for node in nodes:
        node.mkdir()
    store = kv.RedisStore(spark, [f"{node}:1" for node in nodes], cluster=True, splits=4)
    store.upsert(spark.range(300).selectExpr("concat('log:[', id) as key", "cast(id as string) as value"))
    loaded = spark.read.format("tracefold_redis")
    assert store.read().count() == 300
    options = {"nodes": ",".join(f"{node}:1" for node in nodes), "db": 0, "cluster": True, "splits": 4, "prefix": "", "chunk": 50}
    assert loaded.options(**options).load().rdd.getNumPartitions() == 8


def test_expired_keys_are_kept_on_request(spark, scratch):
    store = kv.FolderStore(spark, f"{scratch}/kv")
    store.upsert(spark.createDataFrame([("a", None), ("b", "1")], "key string, value string"), expired=True)
    assert dict(store.read().collect()) == {"a": None, "b": "1"}


def test_record_decoding_and_encoding(spark):
    recs = spark.createDataFrame(
        [(b"1", "[d] ERROR x".encode(), "logs", 0, 5), (b"1", "[d] ERROR x".encode(), "logs", 0, 5),
         (None, None, "logs-retry", 1, 0), (b"2", b'{"audit": 1}', "app-audit", 0, 0)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    decoded = messages.decode_topics(recs).collect()
    assert sorted((r["topic"], r["offset"], r["message"]) for r in decoded) == [("logs", 5, "[d] ERROR x"), ("logs-retry", 0, None)]
    out = messages.to_records(spark.createDataFrame([(7, "m"), (8, None)], "seq bigint, message string")).collect()
    assert [tuple(r) for r in out] == [("7", "m")]


def test_single_file_glob():
    assert broker.single_file_glob("/a/b/log_records.parquet") == "/a/b/log_records.parque[t]"


def test_console_preview_of_a_stream(spark, scratch):
    from tracefold.streaming.reduce import preview_stream

    rows = spark.createDataFrame(
        [(b"1", "[d] ERROR x".encode(), "logs", 0, 5)], "key binary, value binary, topic string, partition int, offset bigint"
    )
    rows.write.parquet(f"{scratch}/records")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/records")
    query = preview_stream(stream.selectExpr("topic", "offset", "cast(value as string) as message"), rows=10,
                           checkpoint=f"{scratch}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def test_one_connection_and_few_calls_per_task(spark, redis_folder):
    node = redis_folder / "calls"
    node.mkdir()
    rows = spark.range(3000).selectExpr("concat('log:[', id) as key", "cast(id as string) as value").repartition(3)
    kv.RedisStore(spark, [f"{node}:1"], chunk_size=600).upsert(rows)
    log = [path.read_text().split() for path in node.glob("*.calls")]
    assert len(log) == 3 and sum(map(len, log)) <= 6  # one connection a task, and a call for each 600 rows
