"""Intermediate tables in the folder that every machine of the cluster shares.

A job that reads one result several times, or loops, writes that result once and reads it back. This cuts
the lineage and survives lost executors. The folder is `spark.checkpoint.dir`; where a session has none,
the warehouse folder takes its place, which a cluster shares as well.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate files, reachable from the driver and all executors.

    Fails where a cluster session names no such folder and its warehouse is on the local disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
        if folder.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return folder.rstrip("/")


class Staging:
    """The intermediate tables of one job run, each written under a new name."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write a frame and return it as read from the written files."""
        path = f"{self.folder}/{len(self._written):03d}"
        frame.write.parquet(path)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        self._written.append((kept, path))
        return kept

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that `keep` wrote and that no later step reads."""
        context = self.spark.sparkContext
        for kept, written in self._written:
            if any(kept is frame for frame in frames):
                path = context._jvm.org.apache.hadoop.fs.Path(written)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
