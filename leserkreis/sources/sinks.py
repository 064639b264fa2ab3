"""Table outputs that are replaced as a whole and never seen half-written.

A table is a folder of immutable versions, `v00000001-<id>`, `v00000002-<id>`, ... . Spark's file committer
writes the `_SUCCESS` marker only after every task of a write has committed, so the newest version with the
marker is the current table. The random id keeps writers apart that start at the same time: each writes a complete
version of its own, and readers follow the last one in the order of names. A failed write leaves the table as it
was, a job may read the current version while it writes the next one, and nothing is ever deleted.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})(-[0-9a-f]{32})?$")


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Name and completeness of every version of a table, the oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    folders = [f.getPath() for f in store.listStatus(root) if f.isDirectory() and _VERSION.match(f.getPath().getName())]
    return sorted((f.getName(), bool(store.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))) for f in folders)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the table at `path`, the oldest first."""
    return [f"{path.rstrip('/')}/{name}" for name, complete in _versions(spark, path) if complete]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at `path`."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    return spark.read.parquet(versions[-1])


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """The version before the current one, or an empty table where there is none.

    One new version therefore replaces a published table and its backup in the same moment.
    """
    versions = complete_versions(spark, path)
    return spark.read.parquet(versions[-2]) if len(versions) > 1 else read_current(spark, path).limit(0)


def write_replace(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write `df` as the new current version of the table at `path` and return the version's folder.

    `columns` selects and orders the output by name, so the written table never depends on the column order
    of `df`.
    """
    versions = _versions(df.sparkSession, path)
    number = int(_VERSION.match(versions[-1][0])[1]) + 1 if versions else 1
    target = f"{path.rstrip('/')}/v{number:08d}-{uuid4().hex}"
    (df.select(*columns) if columns is not None else df).write.parquet(target)
    return target
