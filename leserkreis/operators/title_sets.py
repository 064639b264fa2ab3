"""Groups of titles, of any size, that many people read together."""

from __future__ import annotations

from math import prod

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sets_read_together(people: DataFrame, reads: dict[str, Column], least_share: float) -> DataFrame:
    """(titles, n_titles, readers, share, lift) of every set of two titles or more that `least_share` of the people read.

    `reads` says for each title whether a person reads it (NULL: no). lift is how many times more people read all of
    the titles than if each title found its readers independently of the others.
    """
    read = people.select(F.array_compact(F.array(*[F.when(reads[title], F.lit(title)) for title in sorted(reads)])).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=least_share).fit(read).freqItemsets
    everyone = people.count()
    # One row for each title at most.
    shares = {row.items[0]: row.freq / everyone for row in found.where(F.size("items") == 1).collect()}
    if not shares:
        return found.select(F.col("items").alias("titles"), F.size("items").alias("n_titles"), F.col("freq").alias("readers"), F.lit(0.0).alias("share"), F.lit(0.0).alias("lift")).limit(0)
    share_of = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    expected = F.aggregate("items", F.lit(1.0), lambda product, title: product * share_of[title])
    share = F.col("freq") / everyone
    sets = found.where(F.size("items") > 1)
    return sets.select(F.sort_array("items").alias("titles"), F.size("items").alias("n_titles"), F.col("freq").alias("readers"), share.alias("share"), (share / expected).alias("lift"))
