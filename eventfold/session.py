"""Session settings and shared scratch folders.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: a location every executor can
reach (HDFS, S3, a shared mount). The setting is read from the session. Only
a local-mode session without it gets a private temporary folder, so that tests
and single-machine runs work; a cluster session without it is an error,
because a machine-local folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder that all executors share"
        )
    local = tempfile.mkdtemp(prefix="eventfold-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored under the shared root now, so that no later use computes them again."""
    context, root = df.sparkSession.sparkContext, checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
