"""Iterative proportional fitting (raking) of respondent weights to target margins.

All respondents of a cell (one category in every dimension) get the same factor. So the weights are summed per cell
once, the factors are fitted on these few sums, and one join brings them back to the respondents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_cells(weights: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], tolerance: float, max_rounds: int) -> np.ndarray:
    """Factor of every cell, so that the weighted margins meet their targets.

    A margin is the category of each cell (-1: none) and the target of each category. Each round scales one dimension
    after the other. Raises if the margins have not converged after `max_rounds` rounds.
    """
    factors = np.ones(len(weights))
    for _ in range(max_rounds):
        for category, target in margins:
            total = np.bincount(category + 1, weights * factors, len(target) + 1)[1:]
            step = np.divide(target, total, out=np.ones(len(target)), where=total > 0)
            factors *= np.append(step, 1.0)[category]
        worst = 0.0
        for category, target in margins:
            total = np.bincount(category + 1, weights * factors, len(target) + 1)[1:]
            known = (total > 0) & (target > 0)
            worst = max(worst, np.max(np.abs(total[known] / target[known] - 1), initial=0.0))
        if worst <= tolerance:
            return factors
    raise RuntimeError(f"raking did not converge within {max_rounds} rounds")


def rake(
    spark: SparkSession,
    df: DataFrame,
    weight: str,
    dimensions: Sequence[str],
    targets: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
) -> DataFrame:
    """Add ``raked_weight`` to ``df`` so that weighted margins of ``dimensions`` meet ``targets``.

    ``targets`` has columns (dimension, category, target). A row whose category has no target is not scaled in that
    dimension; a NULL weight stays NULL. The cells come to the driver: as many as the dimensions' categories combine.
    """
    names = [f"_cell_{k}" for k in range(len(dimensions))]
    rows = df.select("*", *[F.col(d).cast("string").alias(n) for d, n in zip(dimensions, names)])
    cells = rows.where(F.col(weight).isNotNull()).groupBy(*names).agg(F.sum(F.col(weight).cast("double")).alias("w")).collect()
    wanted = {(r.dimension, r.category): float(r.target) for r in targets.where("target is not null").collect()}
    margins = []
    for k, dimension in enumerate(dimensions):
        categories = sorted({c for d, c in wanted if d == dimension and c is not None})
        place = {c: i for i, c in enumerate(categories)}
        margins.append((np.array([place.get(r[k], -1) for r in cells], int), np.array([wanted[dimension, c] for c in categories])))
    factors = fit_cells(np.array([r.w for r in cells]), margins, tolerance, max_rounds)
    fitted = [(*r[:-1], float(f)) for r, f in zip(cells, factors)]
    schema = ", ".join([*(f"_fit{n} string" for n in names), "_factor double"])
    same = [F.col(n).eqNullSafe(F.col(f"_fit{n}")) for n in names]
    return rows.join(spark.createDataFrame(fitted, schema), same, "left").select(
        *df.columns, (F.col(weight).cast("double") * F.col("_factor")).alias("raked_weight")
    )
