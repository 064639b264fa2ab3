"""Confidence bounds of weighted reach, by a Poisson bootstrap.

How much would the reach differ if other people had been asked? In every replicate of the study each respondent counts a
random number of times, Poisson-distributed with mean one. The number follows from a hash of the respondent's id and
the replicate's number, so all replicates are summed up in one pass, and a rerun gives the same bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 200
#: Range of the hashes that the numbers are drawn from.
_RANGE = 1 << 30


def times_counted(person: Column, replicate: Column) -> Column:
    """How often a person counts in a replicate; once in replicate 0, the study itself."""
    drawn = F.pmod(F.xxhash64(person, replicate), F.lit(_RANGE))
    chances = [math.exp(-1) / math.factorial(k) for k in range(12)]  # of 0, 1, 2, ... times
    more_than = [round(_RANGE * (1 - sum(chances[: k + 1]))) for k in range(11)]
    times = sum((F.when(drawn < chance, 1).otherwise(0) for chance in more_than), F.lit(0))
    return F.when(replicate == 0, 1).otherwise(times)


def reach_bounds(
    people: DataFrame, reads: dict[str, Column], person: str, weight: str, replicates: int = REPLICATES, level: float = 0.95
) -> DataFrame:
    """(title, reach, reach_low, reach_high): share of the weighted people who read a title, with bounds at `level`.

    `reads` says for each title whether a person reads it (NULL: no). People without a positive weight don't count;
    without any people there are no rows.
    """
    flags = {f"_reads{k}": F.coalesce(condition, F.lit(False)) for k, condition in enumerate(reads.values())}
    asked = people.where(F.col(weight) > 0).select(F.col(person).alias("_id"), F.col(weight).alias("_weight"), *[c.alias(n) for n, c in flags.items()])
    asked = asked.withColumn("_replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    counted = asked.withColumn("_weight", F.col("_weight") * times_counted(F.col("_id"), F.col("_replicate"))).where("_weight > 0")
    sums = counted.groupBy("_replicate").agg(F.sum("_weight").alias("_all"), *[F.sum(F.when(F.col(n), F.col("_weight")).otherwise(0)).alias(n) for n in flags])
    shares = F.array(*[F.struct(F.lit(title).alias("title"), (F.col(n) / F.col("_all")).alias("share")) for title, n in zip(reads, flags)])
    shares = sums.select("_replicate", F.inline(shares))
    repeated = F.when(F.col("_replicate") > 0, F.col("share"))
    return shares.groupBy("title").agg(
        F.max(F.when(F.col("_replicate") == 0, F.col("share"))).alias("reach"),
        F.percentile(repeated, (1 - level) / 2).alias("reach_low"),
        F.percentile(repeated, (1 + level) / 2).alias("reach_high"),
    )
