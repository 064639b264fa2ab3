"""Follow master links from every record to its final master record.

Each record points to one master (uid -> master_uid). Following the links ends at a record that is its own master
(resolved), at one that is missing or has several masters (broken), or comes back to a record already seen (cycle).

Every round doubles the links that a record has followed: it takes over the pointer of the record it points to. So
chains end after a number of rounds that grows with the logarithm of their length. Records still open once a
round finishes none lead into cycles. Doubling finds the records on these cycles and how long each cycle is; from
then on they are ends of chains like any other, and the rest finishes as before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging


def master_links(person: DataFrame) -> DataFrame:
    """(uid, master, ambiguous): the least master of every uid, ambiguous where it has several."""
    pairs = person.select("uid", "master_uid").distinct()
    return pairs.groupBy("uid").agg(F.min("master_uid").alias("master"), (F.count(F.lit(1)) > 1).alias("ambiguous"))


def _on_cycles(rest: DataFrame, staging: Staging) -> DataFrame:
    """(uid, hops) of the records on cycles, hops being the length of the cycle. All of `rest` (uid, master) lead into one.

    Each round doubles the links looked ahead, here without an end. Once two rounds reach equally many records, these
    are the ones on cycles. The least uid seen ahead names the cycle, once no record sees a lesser one further on.
    """
    ahead, reached = rest.select("uid", F.col("master").alias("to"), F.col("master").alias("least")), 0
    while True:
        further = ahead.select(F.col("uid").alias("to"), F.col("to").alias("far"), F.col("least").alias("then"))
        moved = staging.keep(
            ahead.join(further, "to").select(
                "uid", F.col("far").alias("to"), F.least("least", "then").alias("least"), (F.col("then") < F.col("least")).alias("lower")
            )
        )
        found = moved.agg(F.count_distinct("to").alias("reached"), F.max("lower").alias("lower")).first()
        if found.reached == reached and not found.lower:
            break
        ahead, reached = moved.drop("lower"), found.reached
    ring = moved.select(F.col("to").alias("uid")).distinct().join(moved.select("uid", "least"), "uid")
    return ring.join(ring.groupBy("least").agg(F.count(F.lit(1)).alias("hops")), "least").select("uid", "hops")


def resolve_chains(spark: SparkSession, person: DataFrame) -> DataFrame:
    """(uid, root_uid, hops, status) for every distinct uid of `person`."""
    staging = Staging(spark, "master-chains")
    links = staging.keep(master_links(person))
    own = ~F.col("ambiguous") & (F.col("uid") == F.col("master"))
    status = F.when(F.col("ambiguous"), "ambiguous").when(own, "resolved")
    start = links.select("uid", F.col("master").alias("to"), F.when(own, 0).otherwise(1).alias("hops"), status.alias("status"))
    finished, open_ = [start.where("status is not null")], start.where("status is null")
    while not open_.isEmpty():
        known = reduce(DataFrame.union, [*finished, open_])
        ahead = known.select(F.col("uid").alias("to"), F.col("to").alias("far"), F.col("hops").alias("more"), F.col("status").alias("then"))
        stops = F.col("more").isNull() | (F.col("then") == "ambiguous")
        moved = staging.keep(
            open_.drop("status").join(ahead, "to", "left").select(
                "uid",
                F.when(stops, F.col("to")).otherwise(F.col("far")).alias("to"),
                F.when(stops, F.col("hops")).otherwise(F.col("hops") + F.col("more")).alias("hops"),
                F.when(stops, "broken").otherwise(F.col("then")).alias("status"),
            )
        )
        ended = moved.where("status is not null")
        if ended.isEmpty():
            rest = staging.keep(links.join(moved.select("uid"), "uid", "left_semi"))
            ring = staging.keep(_on_cycles(rest, staging))
            ended = ring.select("uid", F.col("uid").alias("to"), "hops", F.lit("cycle").alias("status"))
            outside = rest.join(ring, "uid", "left_anti")
            moved = outside.select("uid", F.col("master").alias("to"), F.lit(1).alias("hops"), F.lit(None).cast("string").alias("status"))
        finished.append(ended)
        open_ = moved.where("status is null")
    return reduce(DataFrame.union, finished).select(
        "uid",
        F.when(F.col("status") == "resolved", F.col("to")).alias("root_uid"),
        F.when(F.col("status") != "ambiguous", F.col("hops")).cast("int").alias("hops"),
        "status",
    )
