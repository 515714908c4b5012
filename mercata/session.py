"""Session settings and the shared storage folder.

Jobs that write tables, land files or keep streaming progress put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from
the running session.  Only a local session without that setting gets a
private temporary folder; a cluster without it is a configuration error,
because a machine-local folder is invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, landed files and stream progress."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="mercata-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/mercata/{purpose}/{uuid.uuid4().hex}"
