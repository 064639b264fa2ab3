"""How subscribers stay, switch between media and leave.

A contract runs on a day if it starts on or before that day and ends after it, in UTC dates; a missing date means never.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.functions.codes import MEDIUM_CODES, OTHER_MEDIUM_CODE, medium_code, utc_date
from leserkreis.operators.contracts import KEY

NO_CONTRACT, OTHER_MEDIUM = "none", "other"
#: Years of a customer that are kept in one row; the days 1 January of one more year have to fit in 63 bits.
BLOCK_YEARS = 60
#: A rate of few contracts is drawn towards the rate of all, as if that many more had been seen.
PRIOR_CONTRACTS = 20
#: Contracts older than this many years share one rate.
OLDEST_YEARS = 15
#: One of this many customers is held out of learning, to measure the quality.
HELD_OUT = 5


def yearly_flow(contracts: DataFrame, last_year: int) -> DataFrame:
    """(org_name, year, from_medium, to_medium, customers): the best medium on 1 January of a year and a year later.

    A customer's contracts are gathered in one row for every `BLOCK_YEARS` years, with a number for each medium whose bits
    are the days 1 January on which it runs. The last bit is the first day of the next block. Years become rows only
    after that, and are counted at once.
    """
    start, end = utc_date(F.col("start_dtz")), utc_date(F.col("end_dtz"))
    first = F.year(start) + F.when(F.dayofyear(start) > 1, 1).otherwise(0)
    spans = contracts.select(*KEY, medium_code(F.col("medium")).alias("code"), first.alias("first"), F.year(F.date_sub(end, 1)).alias("last"))
    spans = spans.where((F.col("first") <= F.col("last")) & (F.col("first") <= last_year + 1))
    spans = spans.withColumns({"from_year": F.col("first") - 1, "to_year": F.least(F.col("last"), F.lit(last_year))})
    block = lambda year: F.floor(F.col(year) / BLOCK_YEARS).cast("int")
    blocks = spans.withColumn("block", F.explode(F.sequence(block("from_year"), block("to_year"))))
    begin = F.col("block") * BLOCK_YEARS
    blocks = blocks.withColumns({"low": F.greatest(F.col("first") - begin, F.lit(0)), "high": F.least(F.col("last") - begin, F.lit(BLOCK_YEARS))})
    days = F.expr("shiftleft(1L, high + 1) - shiftleft(1L, low)")
    media = {**dict(MEDIUM_CODES), OTHER_MEDIUM: OTHER_MEDIUM_CODE}
    per_customer = blocks.groupBy(*KEY, "block").agg(
        F.min("from_year").alias("from_year"),
        F.max("to_year").alias("to_year"),
        *[F.bit_or(F.when(F.col("code") == code, days)).alias(f"on_{name}") for name, code in media.items()],
    )
    within = F.sequence(F.greatest(F.col("from_year"), begin), F.least(F.col("to_year"), begin + BLOCK_YEARS - 1))
    years = per_customer.withColumn("year", F.explode(within))
    best = lambda day: F.coalesce(*[F.when(F.getbit(f"on_{name}", day) == 1, name) for name in media], F.lit(NO_CONTRACT))
    counted = years.groupBy("org_name", "year", best(F.col("year") - begin).alias("from_medium"), best(F.col("year") - begin + 1).alias("to_medium"))
    # A customer's years without a contract between two others are no flow.
    return counted.agg(F.count(F.lit(1)).alias("customers")).where((F.col("from_medium") != NO_CONTRACT) | (F.col("to_medium") != NO_CONTRACT))


def running_contracts(contracts: DataFrame, day: dt.date) -> DataFrame:
    """Contracts that run on a day: key, medium code, age in years and latest end, repeated contracts once.

    The end is what a later day shows; estimates for `day` must not use it.
    """
    start, end = utc_date(F.col("start_dtz")), utc_date(F.col("end_dtz"))
    age = F.least(F.floor(F.datediff(F.lit(day), start) / 365.25), F.lit(OLDEST_YEARS)).cast("int")
    rows = contracts.where((start <= F.lit(day)) & (end > F.lit(day)))
    return rows.groupBy(*KEY, medium_code(F.col("medium")).alias("code"), age.alias("age"), "start_dtz", "medium", "title", "role").agg(
        F.max(end).alias("end")
    )


def ending_rates(running: DataFrame, day: dt.date) -> F.Column:
    """Chance of a running contract to have ended by a later `day`, by medium and age: a table of constant size."""
    ended = F.sum((F.col("end") <= F.lit(day)).cast("int"))
    seen = running.groupBy("code", "age").agg(ended.alias("ended"), F.count(F.lit(1)).alias("n")).collect()
    usual = (sum(r.ended for r in seen) + 1) / (sum(r.n for r in seen) + 2)
    if not seen:
        return F.lit(usual)
    pairs = [(f"{r.code}/{r.age}", (r.ended + PRIOR_CONTRACTS * usual) / (r.n + PRIOR_CONTRACTS)) for r in seen]
    table = F.create_map(*[F.lit(value) for pair in pairs for value in pair])
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", "code", "age")), F.lit(usual))


def lapse_risk(contracts: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Risk of every customer with a running contract to have none a year after `day`, and a check of these risks.

    A customer lapses if all running contracts end, each on its own, and no new one follows. Learnt from the customers
    of a year before: how often contracts of a medium and age end within a year, and how many customers come back.
    Estimates use nothing that happens after the day they start from. The second frame has (uid, org_name, risk,
    lapsed) of the earlier customers that were held out of learning.
    """
    before = day - dt.timedelta(days=365)
    held_out = F.pmod(F.xxhash64(*KEY), F.lit(HELD_OUT)) == 0
    earlier, now = running_contracts(contracts, before), running_contracts(contracts, day)
    rate = ending_rates(earlier.where(~held_out), day)
    chances = lambda running: running.groupBy(*KEY).agg(F.product(rate).alias("chance"))
    stayed = now.select(*KEY).distinct().withColumn("lapsed", F.lit(0))
    known = chances(earlier).join(stayed, KEY, "left").fillna(1, ["lapsed"])
    lapsed, expected = known.where(~held_out).agg(F.sum("lapsed"), F.sum("chance")).first()
    gone = ((lapsed or 0) + 1) / ((expected or 0) + 1)
    risk = F.least(F.lit(1.0), F.col("chance") * F.lit(gone)).alias("risk")
    return chances(now).select(*KEY, risk), known.where(held_out).select(*KEY, risk, "lapsed")
