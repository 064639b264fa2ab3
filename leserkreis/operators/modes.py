"""Per-group modes of many columns, weighted, without repeating rows.

The mode of a column in a group is its non-NULL value with the largest total weight (with weight 1 per
row, the most frequent value), the smallest value on ties, NULL when all values are NULL. Weighting by
a copy count gives exactly the mode over rows repeated that many times.

All columns are handled in one long table (group, column, value): a narrow unpivot, one aggregation of
weights per (group, column, value), one aggregation picking the best value per (group, column), and a
pivot back to one row per group. Each step is a partial aggregation, so a group holding a large share of
all rows is spread over many tasks, and no task keeps a table of all distinct values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leserkreis.functions.names import quoted

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_GROUP_MARKER = "__group__"


def _typed_value(df: DataFrame, column: str) -> F.Column:
    """The value as struct(i bigint, d double, s string) with only its own type's field set, NULL when NULL."""
    dtype = df.schema[column].dataType
    c = quoted(column)
    if isinstance(dtype, _INTEGRAL):
        fields = (c.cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string"))
    elif isinstance(dtype, _FRACTIONAL):
        fields = (F.lit(None).cast("long"), c.cast("double"), F.lit(None).cast("string"))
    else:
        fields = (F.lit(None).cast("long"), F.lit(None).cast("double"), c.cast("string"))
    value = F.struct(fields[0].alias("i"), fields[1].alias("d"), fields[2].alias("s"))
    return F.when(c.isNotNull(), value)


def _restore(column: str, dtype: T.DataType) -> F.Column:
    best = quoted(column)
    if isinstance(dtype, _INTEGRAL):
        return best.getField("i").cast(dtype).alias(column)
    if isinstance(dtype, _FRACTIONAL):
        return best.getField("d").cast(dtype).alias(column)
    return best.getField("s").cast(dtype).alias(column)


def weighted_modes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` present in ``df``: the (weighted) mode of every column of ``columns``.

    ``weight`` names a numeric column of copy counts; rows with weight NULL or below 1 count nothing, and
    groups that only have such rows are absent. Without ``weight`` every row counts once.
    """
    keys = list(keys)
    columns = list(columns)
    w = F.lit(1).cast("long") if weight is None else quoted(weight).cast("long")
    rows = df if weight is None else df.where(quoted(weight) >= 1)
    values = [F.struct(F.lit(1).cast("long").alias("i"), F.lit(None).cast("double").alias("d"),
                       F.lit(None).cast("string").alias("s")).alias(_GROUP_MARKER)]
    values += [_typed_value(df, c).alias(c) for c in columns]
    wide = rows.select(*[quoted(k) for k in keys], w.alias("_w"), *values)
    long = wide.unpivot(keys + ["_w"], [_GROUP_MARKER] + columns, "_col", "_val").where(F.col("_val").isNotNull())
    totals = long.groupBy(*keys, "_col", "_val").agg(F.sum("_w").alias("_total"))
    best = totals.groupBy(*keys, "_col").agg(
        F.min(F.struct((-F.col("_total")).alias("neg"), F.col("_val").alias("val"))).getField("val").alias("_best")
    )
    pivoted = best.groupBy(*keys).pivot("_col", [_GROUP_MARKER] + columns).agg(F.first("_best"))
    return pivoted.select(*[quoted(k) for k in keys], *[_restore(c, df.schema[c].dataType) for c in columns])


def complete_groups(
    modes: DataFrame,
    rows: DataFrame,
    enumerated: dict[str, Sequence[str]],
    observed: Sequence[str],
    wide_key: str,
) -> DataFrame:
    """Modes over every combination of key values, empty groups included with NULL modes.

    ``enumerated`` maps key columns to their full list of values (a fixed domain, such as the age
    classes or the title names taken from the schema); those that must also occur in ``rows`` are listed
    in ``observed``. ``wide_key`` is the key with the most values; its occurring values are read from
    ``rows`` and the fixed domains are generated next to each of them, so no product of two tables
    is formed.
    """
    grid = rows.select(wide_key).distinct()
    for key, domain in enumerated.items():
        grid = grid.withColumn(key, F.explode(F.array(*[F.lit(v) for v in domain])))
    for key in observed:
        # At most the domain's size: the broadcast is bounded by the fixed list of values.
        occurring = rows.select(key).where(F.col(key).isin(*enumerated[key])).distinct()
        grid = grid.join(F.broadcast(occurring), key, "left_semi")
    keys = [wide_key] + list(enumerated)
    return grid.join(modes, keys, "left")
