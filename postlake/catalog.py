"""Where the jobs find their input tables and put their output.

Input tables live in one folder as `<name>.parquet` (a file or a folder). Output goes to
a fresh run folder under the session's checkpoint directory (`spark.checkpoint.dir`),
which on a cluster is shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table `name` from the tables folder `root`."""
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints: the session's `spark.checkpoint.dir`.

    On a cluster the setting is required. A local-mode session without it gets a fresh
    temporary folder, set as its checkpoint directory, since there every task shares
    the machine's disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
        root = tempfile.mkdtemp(prefix="postlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
