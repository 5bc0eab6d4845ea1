"""Long jobs in stages that survive a stop.

A stage's table is written to a folder of its own attempt and then renamed to
its final name, so a table under a final name is whole. A job that starts again
reads the stages it finds and goes on with the first one missing. The file
system has to rename folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class StagedJob:
    """The stages of one job under ``folder``, each a Parquet table ``name.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, name: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of a finished stage, or the one that ``build`` returns, stored first."""
        final = os.path.join(self.folder, f"{name}.parquet")
        fs, target = self._path(final)
        if not fs.exists(target):
            attempt = os.path.join(self.folder, "_attempts", f"{name}-{uuid.uuid4().hex[:12]}")
            build().write.parquet(attempt)
            if not fs.rename(self._path(attempt)[1], target) and not fs.exists(target):
                raise RuntimeError(f"could not commit stage {name}")
        return self.spark.read.parquet(final)
