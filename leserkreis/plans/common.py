"""Parameters and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from leserkreis.session import table_folder
from leserkreis.sources.sinks import write_replace

# Reference date of the reporting period: activity, ages and tenure are measured on this day.
REPORT_DATE = dt.date(2026, 6, 30)


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect) that states what the job ``name`` returns, kept beside the job as ``sql/<name>.sql``.

    The tables are expected as views under their own names. A name in double braces stands for that job's SQL.
    """
    text = resources.files("leserkreis.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: reference_sql(other[1]), text)


def write_and_read(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, columns: list[str] | None = None) -> DataFrame:
    """Replace the output table ``name`` with ``df`` and return the table as written."""
    version = write_replace(df, f"{table_folder(spark, out_dir)}/{name}", columns=columns)
    return spark.read.parquet(version)
