"""Session helpers: the shared folder for checkpoints and job outputs, and plans cut there."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When a local session names none, a private folder is created and registered
    as the checkpoint folder, so that lineage can still be cut with
    ``checkpoint()``.  A cluster must name one, since its machines share no
    temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="skysift-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of one job under the shared folder.

    The same job name maps to the same folder, so re-running a job replaces
    its earlier output.  ``fresh=True`` gives a new folder per run instead,
    for streams whose checkpoint must start empty.
    """
    path = f"{shared_dir(spark)}/skysift/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def saved(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, after which the shuffle files behind it are deleted.

    The rows no longer need them, so long chains of steps hold the disk of one step only.
    Spark releases before 4.1 ignore the setting and free the files later.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as each plan takes the setting when it is made
    finally:
        conf.set(_CLEANUP, before)
