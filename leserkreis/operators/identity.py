"""Find persons who exist as several customers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leserkreis.operators.components import connected_components
from leserkreis.sources.staging import Staging


@F.pandas_udf(StringType())
def comparable(text: pd.Series) -> pd.Series:
    """Text without outer white space, in lower case, letters composed (NFC); NULL where nothing is left.

    Spark has no function that composes letters, so this one runs in Python, on batches.
    """
    return text.map(lambda s: unicodedata.normalize("NFC", s.strip().lower()) or None, na_action="ignore").astype(object)


def identity_keys(person: DataFrame) -> DataFrame:
    """(uid, key) for everything that identifies a person: full name with an e-mail or with a postal address."""
    unit, recipient = "postal_address.residential_unit.", "postal_address.recipient."
    emails = F.filter("reference", lambda r: r.reference == "email")
    rows = person.where("uid = master_uid").select(
        "uid",
        comparable(recipient + "first_name").alias("first"),
        comparable(recipient + "last_name").alias("last"),
        *[comparable(unit + part).alias(part) for part in ("postcode", "street", "house_number")],
        F.transform(emails, lambda r: r.address).alias("emails"),
    ).where("first is not null and last is not null")
    address = ["postcode", "street", "house_number"]
    by_address = rows.dropna(subset=address).select("uid", F.array("first", "last", *address).alias("key"))
    by_email = rows.select("uid", "first", "last", F.explode("emails").alias("email")).withColumn("email", comparable("email"))
    return by_address.union(by_email.where("email is not null").select("uid", F.array("first", "last", "email"))).distinct()


def duplicate_customers(spark: SparkSession, person: DataFrame) -> DataFrame:
    """(uid, group_id, group_size) of every uid that shares a key with another one, directly or through others.

    All customers with a key are linked to the smallest uid that has it, so a common key gives as many links as it
    has customers, not as many as it has pairs.
    """
    staging = Staging(spark, "duplicate-customers")
    keys = staging.keep(identity_keys(person))
    shared = keys.groupBy("key").agg(F.min("uid").alias("first_uid"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keys.join(shared, "key").where("uid != first_uid").select("uid", "first_uid")
    groups = staging.keep(connected_components(links, staging))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("uid"), F.col("component").alias("group_id"), "group_size")
