"""Where jobs write their side tables, models and staging data.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir`` so that a lost executor or a restarted driver finds
the same files. A plain local session without that setting (a laptop or a
test) gets a fresh temporary folder; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "barsmith"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (setting a temporary one only for a local session
    without one)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running barsmith jobs")


def work_root(spark: SparkSession) -> str:
    """The folder all barsmith outputs of this session go under."""
    return f"{checkpoint_root(spark).rstrip('/')}/{_SUBDIR}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses; jobs never delete a folder they did not make."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, label: str) -> str:
    """A folder that later applications find again, e.g. for trained models.

    Spark gives each application its own folder inside ``spark.checkpoint.dir``;
    this one lies beside them.
    """
    own = checkpoint_root(spark).rstrip("/")
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or own.rpartition('/')[0]).rstrip('/')}/{_SUBDIR}/{label}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new run folder and read back.

    Later steps read these rows instead of computing them again, and Spark
    plans with their real size: it broadcasts a small table at once, and
    merges a large one, rather than shuffling what it is joined to first.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
