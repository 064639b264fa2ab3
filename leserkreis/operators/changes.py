"""Differences between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, identity: list[str]) -> DataFrame:
    """The identities whose rows differ between two versions of a table with the same columns, in any order.

    Returns the columns of `identity`, which need not be unique and may be null, and
    rows_added, rows_removed, rows_changed: a row that went and one of the same identity that came count as one
    changed row, the others as removed or added. changed_columns lists, in the order of the table and with commas,
    where the changed rows differ; it is null where rows were also added or removed, as none of them then has a definite
    counterpart. Equal rows cancel out before anything is gathered by identity, so unchanged tables cost one shuffle.
    """
    columns = after.columns
    signed = after.withColumn("_more", F.lit(1)).unionByName(before.withColumn("_more", F.lit(-1)))
    rows = signed.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more != 0")
    # Values that went and came alike cancel out in these sums; decimals, since sums of long hashes overflow.
    others = [c for c in columns if c not in identity]
    moved = [F.sum(F.xxhash64(c).cast("decimal(20,0)") * F.col("_more")) != 0 for c in others]
    came, went = F.sum(F.greatest("_more", F.lit(0))), F.sum(F.greatest(-F.col("_more"), F.lit(0)))
    found = rows.groupBy(*identity).agg(came.alias("_came"), went.alias("_went"), F.array(*moved).alias("_moved"))
    names = F.filter(F.array(*[F.when(F.col("_moved")[k], c) for k, c in enumerate(others)]), lambda c: c.isNotNull())
    return found.select(
        *identity,
        F.greatest(F.col("_came") - F.col("_went"), F.lit(0)).alias("rows_added"),
        F.greatest(F.col("_went") - F.col("_came"), F.lit(0)).alias("rows_removed"),
        F.least("_came", "_went").alias("rows_changed"),
        F.when(F.col("_came") == F.col("_went"), F.array_join(names, ",")).alias("changed_columns"),
    )
