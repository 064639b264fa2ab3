"""Data-quality jobs on the subscriber snapshot and the lookups: master-record groups, repeated rows,
postcodes and first names without lookup matches, lookup fan-out and master-link chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.functions.codes import GENDER_LABELS, normalise_name
from leserkreis.operators import contracts as C
from leserkreis.operators.chains import resolve_chains
from leserkreis.operators.name_match import nearest_names
from leserkreis.operators.priority import priority_profile as priority_rows
from leserkreis.sources.tables import Tables


def priority_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private person rows with their master record's highest-priority medium and preferred reference."""
    return priority_rows(Tables(spark, data_dir).person())


def master_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each master record group and whether the master record itself exists."""
    person = Tables(spark, data_dir).person()
    return person.groupBy("master_uid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("uid") != F.col("master_uid"), 1)).alias("stray_records"),
        F.count_distinct("org_name").alias("organisations"),
        F.max(F.col("uid") == F.col("master_uid")).alias("has_own_record"),
    )


def duplicate_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered in several person rows, and how many of those rows are exact copies.

    Whole rows are compared by the SHA-256 of their fields, so that only keys and digests are shuffled.
    """
    person = Tables(spark, data_dir).person()
    # As binary, text goes into the digest byte by byte.
    whole = F.struct(*person.columns).cast(person.schema.simpleString().replace(":string", ":binary"))
    written = F.to_json(whole, {"ignoreNullFields": "false", "timestampFormat": "G yyyy-MM-dd HH:mm:ss.SSSSSS XXX"})
    copies = person.select(*C.KEY, F.unhex(F.sha2(written, 256)).alias("_row")).groupBy(*C.KEY, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    rows = F.sum("_copies")
    return copies.groupBy(*C.KEY).agg(rows.alias("rows"), (rows - F.count(F.lit(1))).alias("identical_copies")).where("rows > 1")


def _addresses(t: Tables) -> DataFrame:
    return C.private_addresses(C.canonical_rows(t.person()))


def postcode_without_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes of profiled customers with no or several rows in the postcode lookup."""
    t = Tables(spark, data_dir)
    per_code = t.read("postcode_regions").groupBy("PLZ").agg(F.count(F.lit(1)).alias("_regions"))
    customers = _addresses(t).groupBy("PLZ").agg(F.count_distinct(F.struct(*C.KEY)).alias("customers"))
    regions = F.coalesce(F.col("_regions"), F.lit(0))
    return (
        customers.join(per_code, "PLZ", "left")
        .where(regions != 1)
        .select(
            F.col("PLZ").alias("postcode"),
            "customers",
            F.when(regions == 0, "missing").otherwise("ambiguous").alias("reason"),
        )
    )


def first_names_without_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised first names of customers lacking a birth-year or a gender match in the name lookups."""
    t = Tables(spark, data_dir)
    names = (
        _addresses(t)
        .where(F.col("Vorname").isNotNull())
        .select(normalise_name(F.col("Vorname")).alias("name_norm"), *C.KEY)
        .groupBy("name_norm")
        .agg(F.count_distinct(F.struct(*C.KEY)).alias("customers"))
    )
    years = t.read("name_birth_years").select(normalise_name(F.col("Vorname")).alias("name_norm")).distinct().withColumn("in_birth_years", F.lit(True))
    genders = (
        t.read("name_genders").where(F.col("Geschlecht").isin(*GENDER_LABELS))
        .select(normalise_name(F.col("Vorname")).alias("name_norm")).distinct().withColumn("in_genders", F.lit(True))
    )
    out = names.join(years, "name_norm", "left").join(genders, "name_norm", "left").select(
        "name_norm",
        "customers",
        F.coalesce(F.col("in_birth_years"), F.lit(False)).alias("in_birth_years"),
        F.coalesce(F.col("in_genders"), F.lit(False)).alias("in_genders"),
    )
    return out.where(~F.col("in_birth_years") | ~F.col("in_genders"))


def first_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names of customers that no lookup knows, with the known name that they are probably meant to be.

    With the known name these customers get an age and a gender.
    """
    t = Tables(spark, data_dir)
    unknown = first_names_without_demographics(spark, data_dir).where("not in_birth_years and not in_genders")
    known = t.read("name_birth_years").join(t.read("name_genders").where(F.col("Geschlecht").isin(*GENDER_LABELS)).select(normalise_name(F.col("Vorname")).alias("name")), normalise_name(F.col("Vorname")) == F.col("name"), "left_semi")
    found = nearest_names(unknown.select(F.col("name_norm").alias("name")), known.select(normalise_name(F.col("Vorname")).alias("name")))
    return unknown.join(found, F.col("name_norm") == F.col("name")).select("name_norm", "customers", "known_name", "errors")


def name_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names whose lookups give several birth years or genders (profile rows multiply)."""
    t = Tables(spark, data_dir)
    years = t.read("name_birth_years").groupBy(normalise_name(F.col("Vorname")).alias("name_norm")).agg(
        F.count(F.lit(1)).alias("birth_years")
    )
    genders = (
        t.read("name_genders").where(F.col("Geschlecht").isin(*GENDER_LABELS))
        .groupBy(normalise_name(F.col("Vorname")).alias("name_norm"))
        .agg(F.count(F.lit(1)).alias("genders"))
    )
    return (
        years.join(genders, "name_norm", "inner")
        .withColumn("pairs", F.col("birth_years") * F.col("genders"))
        .where(F.col("pairs") > 1)
    )


def resolve_master_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's final master record, with broken and circular master links."""
    return resolve_chains(spark, Tables(spark, data_dir).person())
