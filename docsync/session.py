"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and timestamps without zone read as TIMESTAMP_NTZ.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Stream state (per-key aggregates) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "docsync",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write status tables, ledgers, stream checkpoints and lineage cuts
    there.  On a cluster the setting must name shared storage; only a local
    session without the setting gets a fresh private folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="docsync-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "docsync-runs", job, uuid.uuid4().hex)


# Folders that the innermost open scope will delete.
_scope: ContextVar[list[str] | None] = ContextVar("scope", default=None)


@contextmanager
def run_scope(spark: SparkSession) -> Iterator[None]:
    """Delete what is stored in folders from ``scoped_dir`` inside the block, as by ``cut_lineage``, when it ends.

    Whatever is read after the block must have been written elsewhere.  Long
    runs wrap each pass in a scope, so their copies do not pile up.
    """
    made: list[str] = []
    token = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scoped_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for ``job`` that goes when the innermost open ``run_scope`` ends."""
    path = new_run_dir(spark, job)
    made = _scope.get()
    if made is not None:
        made.append(path)
    return path


def cut_lineage(df):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Iterations and reused intermediates are cut this way so that plans do
    not grow with the number of rounds, and a lost executor re-reads the
    stored copy instead of recomputing from the start.  Writing computes the
    data once (an unpersisted eager checkpoint would compute it twice).
    """
    spark = df.sparkSession
    path = scoped_dir(spark, "lineage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
