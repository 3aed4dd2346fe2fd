"""Session helpers: a tuned SparkSession builder and the shared work folder.

Jobs that keep state (streaming checkpoints, written intermediate tables,
iterative graph algorithms that cut lineage) store it under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage so that a lost executor's work can be recomputed from it; nothing is
ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "keytally",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the settings these jobs expect.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits hot keys.  Session time zone is UTC, although
    every time bucket in the library is computed zone-free anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a job that needs durable scratch space must
    not silently fall back to a machine-local folder.  Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="keytally-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running stateful jobs")
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` for checkpoints unless the session already names one.

    ``spark.checkpoint.dir`` is fixed when the session starts; a session
    started without it gets ``folder`` as its context's checkpoint folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result is read more than once (a table feeding both a
    summary and a join, a training set, each round of an iterative
    algorithm): later reads, and recovery after a lost executor, start from
    the written table instead of recomputing the plan, and lineage stays
    short.  A Parquet table is written in one pass (an eager RDD checkpoint
    of an unpersisted plan computes it twice) and later reads are columnar.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "tables")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written like :func:`reliable_checkpoint`, and removed when the block ends.

    For large tables that a job is done with long before its session ends.
    What leaves the block must have been written itself.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "tables")
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
