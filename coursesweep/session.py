"""Session settings the jobs rely on: a shared checkpoint folder and scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class CheckpointDirMissing(RuntimeError):
    """Raised on a cluster whose session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by every executor.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and the
    multi-step jobs keep their outputs here, so a lost executor never forces a
    recomputation from the raw extract. On a cluster the folder must be set by
    the deployment (``spark.checkpoint.dir``); only a local-mode session gets a
    fresh temporary folder of its own when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job"
            )
        configured = tempfile.mkdtemp(prefix="coursesweep-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder path that is the same in every application, for outputs that a restarted job continues.

    Spark's own checkpoint folder gets a new random part in each application,
    so this one lies beside it, in the folder that ``spark.checkpoint.dir`` names.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return f"{(base or checkpoint_dir(spark)).rstrip('/')}/lasting/{name}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
