"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import SparkSession

# Settings every job assumes. Dates are defined in UTC; adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; stream state is kept in RocksDB on disk.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "leserkreis",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``JOB_CONF`` plus ``conf``.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_folder(spark: SparkSession, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Root folder for the tables the jobs write: `out_dir` or a part of the session's warehouse folder.

    In the warehouse, tables that a later job reads again are kept apart by `data_dir`, the folder they are made from.
    """
    if out_dir:
        return out_dir.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/leserkreis"
    return f"{root}/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}" if data_dir else root
