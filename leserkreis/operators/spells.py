"""Unbroken subscription periods (spells) of customers, and how long they last.

A contract runs on a day if it starts on or before that day and ends after it, in UTC dates; a missing date means never.
A spell is a longest run of days on each of which at least one contract runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leserkreis.functions.codes import medium_code, medium_name, utc_date
from leserkreis.operators.contracts import KEY
from leserkreis.operators.retention import NO_CONTRACT, OTHER_MEDIUM

#: Width of a 95 % confidence interval in standard errors.
Z = 1.96


def contract_days(contracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`keys`, start_date and end_date of the contracts that run on some day; the end date is the first day without."""
    days = contracts.select(*keys, utc_date(F.col("start_dtz")).alias("start_date"), utc_date(F.col("end_dtz")).alias("end_date"))
    return days.where("start_date < end_date")


def subscription_spells(contracts: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """(keys, spell, start_date, end_date, gap_days): the spells of every key, numbered from 1, and the days without before.

    Contracts are first reduced to the latest end per start date, within the tasks already. The windows over a key then hold
    at most one row per calendar day, however many contracts or repeated rows the key has.
    """
    keys = list(keys)
    days = contract_days(contracts, keys).groupBy(*keys, "start_date").agg(F.max("end_date").alias("end_date"))
    in_order = Window.partitionBy(*keys).orderBy("start_date")
    ended_before = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("_begins", F.coalesce(F.col("start_date") > ended_before, F.lit(True)).cast("int"))
    numbered = begins.withColumn("spell", F.sum("_begins").over(in_order).cast("int"))
    spells = numbered.groupBy(*keys, "spell").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    gap = F.datediff("start_date", F.lag("end_date").over(Window.partitionBy(*keys).orderBy("spell")))
    return spells.withColumn("gap_days", gap)


def survival_curves(spells: DataFrame, by: str, as_of: dt.date) -> DataFrame:
    """(by, days, at_risk, ended, survival, low, high): share of spells that last longer than `days`, with 95 % bounds.

    Spells that still run on `as_of` count as not ended (Kaplan-Meier estimate with Greenwood's variance). The windows run over
    one row per number of days, which the calendar bounds.
    """
    last = F.lit(as_of)
    ended = F.col("end_date") <= last
    lasted = spells.where(F.col("start_date") <= last).select(by, F.datediff(F.least("end_date", last), "start_date").alias("days"), ended.cast("long").alias("over"))
    counts = lasted.groupBy(by, "days").agg(F.sum("over").alias("ended"), F.count(F.lit(1)).alias("n"))
    longest_first = Window.partitionBy(by).orderBy(F.desc("days"))
    steps = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("ended > 0")
    so_far = Window.partitionBy(by).orderBy("days")
    left = F.col("at_risk") - F.col("ended")
    variance = F.sum(F.when(left > 0, F.col("ended") / (F.col("at_risk") * left))).over(so_far)
    curve = steps.select(by, "days", "at_risk", "ended", F.product(left / F.col("at_risk")).over(so_far).alias("survival"), variance.alias("_v"))
    bound = lambda sign: F.when(F.col("survival") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("survival") * (1 + sign * Z * F.sqrt("_v"))))).otherwise(0.0)
    return curve.withColumns({"low": bound(-1), "high": bound(1)}).drop("_v")


def state_on_day(pairs: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """What each customer subscribed to on the day of a row of `pairs` (uid, org_name, day and other columns).

    Adds medium_then (the best medium of the contracts that ran on the day; `none` without any), subscribed_since (first day of
    the spell that covers it) and left_on (the spell's end, where `as_of` has reached it). Rows of `pairs` have to differ.
    """
    columns = pairs.columns
    runs_then = (F.col("start_date") <= F.col("day")) & (F.col("end_date") > F.col("day"))
    coded = contracts.withColumn("code", medium_code(F.col("medium")))
    media = contract_days(coded, [*KEY, "code"]).distinct()
    joined = lambda left, right: left.alias("p").join(right.alias("c"), (F.col("p.uid") == F.col("c.uid")) & (F.col("p.org_name") == F.col("c.org_name")) & runs_then, "left")
    mine = [F.col(f"p.{c}") for c in columns]
    then = joined(pairs, media).groupBy(*mine).agg(F.min("code").alias("code"))
    name = F.when(F.col("code").isNull(), NO_CONTRACT).otherwise(F.coalesce(medium_name(F.col("code")), F.lit(OTHER_MEDIUM)))
    return joined(then.withColumn("medium_then", name).drop("code"), subscription_spells(contracts)).select(
        *mine, "medium_then", F.col("start_date").alias("subscribed_since"), F.when(F.col("end_date") <= F.lit(as_of), F.col("end_date")).alias("left_on")
    )
