"""A join that spreads known hot keys over several tasks.

Other joins leave the strategy to adaptive execution: it broadcasts a side by its measured bytes and splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    left_hot: Column,
    right_hot: Column,
    salt_from: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """Equi-join on ``on`` that splits known hot keys of ``left`` over ``buckets`` tasks.

    Rows of ``left`` with ``left_hot`` true get a salt from a hash of ``salt_from``; rows of ``right`` with
    ``right_hot`` true are repeated once per salt value, all other rows keep salt 0. The result is exactly
    the plain join: every left row meets every matching right row once. Only the hot keys' right rows are
    repeated, so the cost is ``buckets`` copies of a few rows rather than of the whole right side.
    """
    salted_left = left.withColumn(
        "_salt",
        F.when(left_hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)).cast("int"))
        .otherwise(F.lit(0)),
    )
    salted_right = right.withColumn(
        "_salt",
        F.explode(
            F.when(right_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return salted_left.join(salted_right, list(on) + ["_salt"], how).drop("_salt")
