"""Spark session settings used by the command line and the tests.

Jobs never create sessions themselves; they take the caller's session.  The
helpers here only supply defaults for a stand-alone run: adaptive query
execution with skew-join splitting, and a reliable checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # the city run submits independent jobs together; share the executors among them
    "spark.scheduler.mode": "FAIR",
    # windows-1251 snapshots need the JVM's full charset list
    "spark.sql.legacy.javaCharsets": "true",
}


#: Tables written by ``staged`` in the innermost block of this thread that drops them.
_intermediates: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("intermediates", default=None)


def build_session(master: str | None = None, app_name: str = "netcadastre",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied on top of the cluster's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as it is.  Only when
    the setting is absent (a single-machine run) a folder of our own is taken.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="netcadastre-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared checkpoint folder and read back.

    Used before a table is joined with itself: both sides then read the
    written rows instead of evaluating the upstream joins twice, and the
    lineage is cut, so a lost executor recomputes from the written table.
    Texts and token ids take most of the disk, so the rows are packed tighter
    than by Spark's default codec.
    Within ``dropping_intermediates`` the folder is removed at the block's end.
    """
    path = scratch_path(df.sparkSession, purpose)
    written = _intermediates.get()
    if written is not None:
        written.append((df.sparkSession, path))
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """Remove every table that ``staged`` writes within the block, once the block ends.

    For jobs that write their result inside the block: a result still to be
    computed would miss its inputs afterwards.  Threads started within the
    block need a block of their own.
    """
    written: list[tuple[SparkSession, str]] = []
    outer = _intermediates.set(written)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for spark, path in written:
            fs, folder = file_system(spark, path)
            fs.delete(folder, True)
