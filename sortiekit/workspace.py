"""Intermediate results in the shared folder, so that lost executors cost little."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame

from sortiekit.runtime import new_folder


class Workspace:
    """Writes intermediate tables under the cluster's shared folder and rereads them.

    With ``folder``, they lie there instead, to be read by later jobs.  ``drop``
    deletes tables that this workspace wrote and nothing else.
    """

    def __init__(self, spark, name: str, folder: str | None = None):
        self._spark, self._name, self._parent, self._folders = spark, name, folder, {}

    def save(self, frame: DataFrame) -> DataFrame:
        folder = f"{self._parent}/{self._name}-{uuid.uuid4().hex[:12]}" if self._parent else new_folder(self._spark, self._name)
        frame.write.parquet(folder)
        saved = self._spark.read.schema(frame.schema).parquet(folder)
        self._folders[id(saved)] = (saved, folder)
        return saved

    def folder_of(self, frame: DataFrame) -> str:
        """Where ``save`` put a table."""
        return self._folders[id(frame)][1]

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of frames that nobody holds any more.

        It does so when the driver's JVM collects garbage, which may be long after
        the executors' disks are full.
        """
        gc.collect()
        self._spark._jvm.System.gc()

    def drop(self, *frames: DataFrame) -> None:
        for frame in frames:
            _, folder = self._folders.pop(id(frame))
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
