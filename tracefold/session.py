"""Session settings the jobs rely on, and where they keep their state.

* Time zone: date texts are UTC and are formatted with ``date_format``, which
  uses the session zone, so jobs run with ``spark.sql.session.timeZone=UTC``.
* Adaptive execution: joins whose sides are measured at runtime (the
  dictionary lookups) are broadcast only when the measured side is small, and
  skewed partitions (one trace may own a third of all rows) are split.
* State: streaming checkpoints, store tables and lineage checkpoints live
  under the folder named by ``spark.checkpoint.dir``, which on a cluster must
  be shared storage. Only a local session without that setting gets a fresh
  temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tracefold", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings above; ``master`` is left to ``spark-submit`` when None."""
    builder = SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master)
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def ship_code() -> None:
    """Send this package's functions and classes to executors by value.

    Python tasks (sinks, pandas batches) then run even where the package is
    not installed on the executors.
    """
    import tracefold
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tracefold)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the time zone and adaptive settings to an existing session and make sure state has a home."""
    ship_code()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


NARROW_ROW_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "6m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def prepare_narrow_rows(spark: SparkSession) -> SparkSession:
    """Give each task a small part of a file or shuffle, for jobs that group very many narrow rows.

    Such rows shrink to a few bytes each there, and take fifty times that in a task's memory.
    """
    for key, value in NARROW_ROW_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared state folder: ``spark.checkpoint.dir``, else a temporary folder for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    known = _LOCAL_ROOTS.get(sc.applicationId)
    if known:
        return known
    current = sc.getCheckpointDir()
    if current is not None:
        # setCheckpointDir adds a per-application subfolder; keep state beside it.
        root = current.rstrip("/").rsplit("/", 1)[0]
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="tracefold-")
        sc.setCheckpointDir(root)
    else:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder for streaming state and checkpoints")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared state folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
