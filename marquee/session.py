"""Session settings and the shared work folder.

Jobs that publish snapshots, keep upsert tables or cut lineage need a folder
every executor can reach.  On a cluster that is the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "marquee.warehouse"

# Settings the operators are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and timestamps are read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "marquee", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: writing to a machine-local folder would
    lose data as soon as an executor goes away.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no cluster folder; a fresh private one will do.
        value = tempfile.mkdtemp(prefix="marquee-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    The frame is written as Parquet under a fresh folder and read back, so it
    is computed exactly once, later plans read only the columns they use, and
    a lost executor costs a re-read instead of a recomputation from the
    landed files.  The folder is removed when the session's JVM ends, or
    earlier by :func:`discard` or at the end of :func:`temporary_frames`.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    options = {"compression": compression} if compression else {}
    df.write.options(**options).parquet(path)
    fs, folder = _hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._scratch_path = path
    if getattr(_open, "frames", None) is not None:
        _open.frames.append(stored)
    return stored


_open = threading.local()


@contextmanager
def temporary_frames() -> Iterator[None]:
    """Remove what this thread materializes inside the block at its end, so that a stream's batches leave nothing behind."""
    outer, _open.frames = getattr(_open, "frames", None), []
    try:
        yield
    finally:
        frames, _open.frames = _open.frames, outer
        discard(*frames)


def discard(*frames: DataFrame) -> None:
    """Remove the folders of frames that :func:`materialize` returned and nothing reads any more."""
    for df in frames:
        path = getattr(df, "_scratch_path", None)
        if path:
            fs, folder = _hadoop_path(df.sparkSession, path)
            fs.delete(folder, True)


def _hadoop_path(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the published tables: ``marquee.warehouse``, else under the checkpoint folder."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{checkpoint_dir(spark)}/marquee"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's intermediate tables."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least one input partition per core.

    A large table already scans as many splits as the cluster has cores and is
    returned unchanged; a small file that scans as one or two splits (a Parquet
    file with few row groups) is dealt round-robin over the cores first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
