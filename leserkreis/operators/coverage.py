"""Combinations of titles that reach the most people when nobody counts twice."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most titles for which all combinations are compared: a million sums.
MOST_TITLES = 20


def best_combinations(people: DataFrame, reads: dict[str, Column], weight: Column) -> DataFrame:
    """(k, titles, net_readers, net_reach): for every number of titles the combination with the greatest weight of readers.

    `reads` says for each title whether a person reads it (NULL: no). Spark sums up the weights per set of titles that people
    read; at most 2^titles sums leave it. All combinations are then compared at once: who is not reached by a combination
    reads only titles outside it, and the weights of all subsets of a set follow from those with one title less.
    """
    titles = sorted(reads)
    if len(titles) > MOST_TITLES:
        raise ValueError(f"{len(titles)} titles have too many combinations to compare, at most {MOST_TITLES} are possible")
    read = sum((F.when(reads[title], F.lit(1 << k)).otherwise(0) for k, title in enumerate(titles)), F.lit(0))
    sums = people.where(weight > 0).groupBy(read.alias("read")).agg(F.sum(weight).alias("weight")).toPandas()
    within = np.zeros(1 << len(titles))
    within[sums["read"].to_numpy(int)] = sums["weight"]
    everyone = within.sum()
    within[0] = 0
    for k in range(len(titles)):
        halves = within.reshape(-1, 2, 1 << k)
        halves[:, 1] += halves[:, 0]
    reached = within[-1] - within[::-1]  # the complement of a set stands at the mirrored place
    size = np.bitwise_count(np.arange(1 << len(titles)))
    rows = []
    for k in range(1, len(titles) + 1):
        best = int(np.where(size == k, reached, -1.0).argmax())
        share = float(reached[best] / everyone) if everyone else None
        rows.append((k, [t for at, t in enumerate(titles) if best >> at & 1], float(reached[best]), share))
    return people.sparkSession.createDataFrame(rows, "k int, titles array<string>, net_readers double, net_reach double")
