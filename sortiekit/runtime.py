"""Where jobs put the files they make.

Jobs that write extracts, models or streaming checkpoints need a folder that
every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
these helpers read that setting from the session and hand out a fresh,
uniquely named sub-folder per use, so no run overwrites another.  Only in
local mode, where no shared folder is configured, do they fall back to a new
temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="sortiekit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet existing, under the shared folder for one output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
