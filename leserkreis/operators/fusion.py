"""Give every customer a study respondent of the same kind as donor of all study answers.

Customers look for donors in ever wider groups: first those who agree in all fields, then in all but the last, and so on.
Within a group the donors serve in proportion to their weights. The group's customers are numbered; each donor has a span of
that number line as long as its share, and serves the customers whose numbers (plus a half) lie in it. A span of
length x holds x numbers, rounded up or down. All sums are of whole numbers, so spans neither overlap nor leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging

#: Weights count in millionths.
WEIGHT_UNITS = 1_000_000
#: Tasks that share the numbering of one group.
BUCKETS = 64


def running_totals(rows: DataFrame, keys: Sequence[str], amount: str, order: Sequence[str]) -> DataFrame:
    """Add `_upto`, the running total of a whole-number column within `keys`, and `_all`, its total.

    The order is that of a hash of `order`, so a large group is summed up in `BUCKETS` parts, which then start where the
    parts before them end. The window over the parts runs over `BUCKETS` rows of a group.
    """
    keys = list(keys)
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    sums = parts.groupBy(*keys, "_part").agg(F.sum(amount).alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), F.sum("_sum").over(group).alias("_all"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return parts.join(starts, [*keys, "_part"]).withColumn("_upto", F.col("_start") + F.sum(amount).over(within)).drop("_part", "_start")


def assign_donors(recipients: DataFrame, donors: DataFrame, fields: Sequence[str], donor: str, weight: str) -> DataFrame:
    """`recipients` with match_level and donor_id.

    match_level is 1 where some donor agrees in all `fields`, 2 where in all but the last, and so on; 0 where none agrees in the
    first. NULL agrees with nothing. Recipients have to differ from each other; donors need a positive weight.
    """
    staging = Staging(recipients.sparkSession, "donors")
    levels = {k + 1: list(fields[: len(fields) - k]) for k in range(len(fields))}
    columns, cell = recipients.columns, ["_level", *(f"_{f}" for f in fields)]
    units = F.round(F.col(weight) * WEIGHT_UNITS).cast("long")
    donors = staging.keep(donors.select(*fields, F.col(donor).alias("donor_id"), units.alias("_units")))

    found = recipients
    for level, used in levels.items():
        groups = donors.select(*used).dropna().distinct().withColumn(f"_has{level}", F.lit(level))
        found = found.join(groups, used, "left")
    level = F.coalesce(*[F.col(f"_has{k}") for k in levels], F.lit(0))

    def in_cell(rows: DataFrame) -> DataFrame:
        """Fields that a level does not compare are empty in its cells."""
        compared = {f"_{f}": F.when(F.col("_level") <= len(fields) - k, F.col(f)).otherwise("") for k, f in enumerate(fields)}
        return rows.withColumns(compared)

    found = in_cell(found.select(*columns, level.alias("_level"))).withColumn("_one", F.lit(1).cast("long"))
    found = staging.keep(found)
    numbered = running_totals(found.where("_level > 0"), cell, "_one", columns).withColumn("_number", F.col("_upto") - 1).drop("_upto")
    needed = found.where("_level > 0").groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))

    offered = in_cell(donors.withColumn("_level", F.explode(F.array(*map(F.lit, levels))))).dropna(subset=cell)
    # A row per kind of customer; the donors are many more than their well compressed file suggests.
    spans = running_totals(offered.join(F.broadcast(needed), cell), cell, "_units", ["donor_id"])
    # The first number at or after a place on the line: numbers stand at a half, a donor's units end at _upto of _all.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    spans = spans.withColumns({"_all": wide("_all"), "_n": wide("_n"), "_to": wide("_upto"), "_from": (F.col("_upto") - F.col("_units")).cast("decimal(19,0)")})
    first = lambda place: F.expr(f"(2 * {place} * _n + _all - 1) div (2 * _all)")
    spans = spans.select(*cell, "donor_id", first("_from").alias("_low"), first("_to").alias("_high")).where("_low < _high")
    served = spans.select(*cell, "donor_id", F.explode(F.expr("sequence(_low, _high - 1)")).alias("_number"))
    # There are as many numbers served as customers, far more than the spans that they unfold from: never broadcast them.
    matched = numbered.join(served.hint("merge"), [*cell, "_number"], "left").select(*columns, F.col("_level").alias("match_level"), "donor_id")
    return matched.union(found.where("_level = 0").select(*columns, "_level", F.lit(None).cast("long")))
