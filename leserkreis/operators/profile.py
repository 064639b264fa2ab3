"""Customer profile operators: assemble the profile and attach title region, demographics and region keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.functions.codes import GENDER_LABELS, normalise_name, profile_age_class
from leserkreis.operators.contracts import (
    ADDRESS_COLUMNS,
    EXCLUDED_ORGS,
    KEY,
    canonical_rows,
    explode_contracts,
    explode_usage,
    private_addresses,
    profile_media,
)

# Titles that never form a profile row (children's and special editions).
EXCLUDED_TITLES = ("kind", "rs")

PROFILE_HEAD = ["UID", "Org_Name", "Titel", "Medium", "Role", "Status"]
PROFILE_ADDRESS = ["Anrede_GP", "Vorname", "Name", "Strasse", "Hausnummer", "PLZ", "Stadt", "Land"]
PROFILE_SINCE = ["Kundin_Seit_Medium", "Kundin_Seit_Erstabo"]
PROFILE_CORE_COLUMNS = PROFILE_HEAD + PROFILE_ADDRESS + PROFILE_SINCE
TITLE_REGION_COLUMNS = ["NameTageszeitung", "NameTageszeitungStudie"]
USAGE_COLUMNS = ["Letzte_Nutzung_PC", "Letzte_Nutzung_EP"]
DEMOGRAPHIC_COLUMNS = ["Gender", "Alter", "KGS", "KGS5", "KGS3", "Altersklasse_Studie"]


def profile_core(person: DataFrame, as_of: dt.date | str, excluded_orgs: tuple[str, ...] | None = EXCLUDED_ORGS) -> DataFrame:
    """One row per key, best-coded latest medium and distinct private address (none: NULL address).

    Columns ``PROFILE_CORE_COLUMNS`` plus ``key_uid`` (the numeric uid) for further joins; Org_Name is the
    organisation key.
    """
    rows = canonical_rows(person, excluded_orgs)
    media = profile_media(explode_contracts(rows), as_of)
    addresses = private_addresses(rows).dropDuplicates()
    joined = media.join(addresses, KEY, "left")
    return joined.select(
        F.col("uid").alias("key_uid"),
        F.col("uid").cast("string").alias("UID"),
        F.col("org_name").alias("Org_Name"),
        "Titel",
        "Medium",
        "Role",
        "Status",
        *PROFILE_ADDRESS,
        *PROFILE_SINCE,
    )


def attach_title_region(profile: DataFrame, title_regions: DataFrame) -> DataFrame:
    """Region and study key of the profile's title by exact code; NULL for titles without a row."""
    lookup = title_regions.select("Titel", *TITLE_REGION_COLUMNS)
    return profile.join(lookup, "Titel", "left")


def exclude_titles(profile: DataFrame, titles: tuple[str, ...] = EXCLUDED_TITLES) -> DataFrame:
    """Drop rows whose title is NULL or one of ``titles``."""
    return profile.where(F.col("Titel").isNotNull() & ~F.col("Titel").isin(*titles))


def basic_profile(person: DataFrame, title_regions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Profile rows of the kept organisations with title region, without excluded titles."""
    core = exclude_titles(profile_core(person, as_of))
    return attach_title_region(core, title_regions).select("key_uid", *PROFILE_CORE_COLUMNS, *TITLE_REGION_COLUMNS)


def name_demographics(birth_years: DataFrame, genders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Age and gender candidates per first name: every birth-year row with every matching gender row.

    Names match after trimming white space and lower-casing; genders other than weiblich and männlich are
    left out. Repeated rows repeat output rows.
    """
    year = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)).year
    by = birth_years.select("Vorname", "Geburtsjahr", normalise_name(F.col("Vorname")).alias("_name"))
    gd = genders.where(F.col("Geschlecht").isin(*GENDER_LABELS)).select(
        normalise_name(F.col("Vorname")).alias("_name"), F.col("Geschlecht").alias("Gender")
    )
    return by.join(gd, "_name", "inner").select(
        "Vorname",
        "Geburtsjahr",
        (F.lit(year) - F.col("Geburtsjahr")).cast("int").alias("Alter"),
        "Gender",
        "_name",
    )


def attach_demographics(profile: DataFrame, names: DataFrame) -> DataFrame:
    """Repeat each profile row for every name candidate of its first name (none: NULL Gender, Alter)."""
    lookup = names.select("_name", "Gender", "Alter")
    return (
        profile.withColumn("_name", normalise_name(F.col("Vorname")))
        .join(lookup, "_name", "left")
        .drop("_name")
    )


def attach_region(profile: DataFrame, postcode_regions: DataFrame) -> DataFrame:
    """Repeat each profile row for every lookup row of its postcode (exact text; none: NULL keys)."""
    lookup = postcode_regions.select("PLZ", "KGS", "KGS5", "KGS3")
    return profile.join(lookup, "PLZ", "left")


def full_profile(
    person: DataFrame,
    title_regions: DataFrame,
    birth_years: DataFrame,
    genders: DataFrame,
    postcode_regions: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """Basic profile with inferred gender and age, regional keys and study age class."""
    basic = basic_profile(person, title_regions, as_of)
    names = name_demographics(birth_years, genders, as_of)
    out = attach_region(attach_demographics(basic, names), postcode_regions)
    return out.withColumn("Altersklasse_Studie", profile_age_class(F.col("Alter"))).select(
        *PROFILE_CORE_COLUMNS, *TITLE_REGION_COLUMNS, *DEMOGRAPHIC_COLUMNS
    )


def last_usage(person: DataFrame) -> DataFrame:
    """Latest use of paid content ('pc') and e-paper ('ep') per (uid, org_name) over all records.

    One aggregation with conditional maxima; NULL org_name forms its own group.
    """
    usage = explode_usage(person).where(F.col("medium").isin("pc", "ep"))
    return usage.groupBy(*KEY).agg(
        F.max(F.when(F.col("medium") == "pc", F.col("last_usage"))).alias("Letzte_Nutzung_PC"),
        F.max(F.when(F.col("medium") == "ep", F.col("last_usage"))).alias("Letzte_Nutzung_EP"),
    )


def profile_with_usage(person: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Profile core of every organisation (NULL org_name left out) with last usage dates.

    No organisation and no title is excluded. Keeps ``key_uid`` for the survey join.
    """
    core = profile_core(person, as_of, excluded_orgs=())
    usage = last_usage(person).withColumnRenamed("uid", "key_uid").withColumnRenamed("org_name", "Org_Name")
    return core.join(usage, ["key_uid", "Org_Name"], "left").select("key_uid", *PROFILE_CORE_COLUMNS, *USAGE_COLUMNS)
