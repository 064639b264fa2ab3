"""Per master record: highest-priority subscription medium and preferred contact reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.functions.codes import gender_from_salutation
from leserkreis.operators.contracts import EXCLUDED_ORGS

# Salutations of private persons whose contracts and rows count; references also count for 'Undefiniert'.
PERSON_SALUTATIONS = ("Herr", "Frau")
REFERENCE_SALUTATIONS = ("Herr", "Frau", "Undefiniert")
# Medium priority: print first, then e-paper, then paid content. Any other medium has no priority
# and sorts before print, like a NULL sort key does.
MEDIUM_PRIORITY = (("print", 1), ("ep", 2), ("pc", 3))
PREFERRED_REFERENCE = "email"


def _kept(person: DataFrame, excluded_orgs: tuple[str, ...]) -> DataFrame:
    return person.where(F.col("org_name").isNotNull() & ~F.col("org_name").isin(*excluded_orgs))


def _salutation() -> F.Column:
    return F.col("postal_address.recipient.salutation")


def medium_choice(person: DataFrame, excluded_orgs: tuple[str, ...] = EXCLUDED_ORGS) -> DataFrame:
    """(master_uid, Sub_Medium, Start_Date, End_Date) of the best-ranked contract per master record.

    The minimum of (rank, medium, start, end) picks one whole contract; among equal ranks the smallest
    medium, start and end win, so the choice is repeatable. Partial aggregation handles large masters.
    """
    rows = _kept(person, excluded_orgs).where(_salutation().isin(*PERSON_SALUTATIONS))
    contracts = rows.select("master_uid", F.explode("sub").alias("s"))
    rank = None
    for name, value in MEDIUM_PRIORITY:
        rank = F.when(F.col("s.medium") == name, value) if rank is None else rank.when(F.col("s.medium") == name, value)
    rank = rank.otherwise(0)
    best = F.min(F.struct(rank.alias("rank"), F.col("s.medium").alias("m"), F.col("s.start_dtz").alias("st"), F.col("s.end_dtz").alias("en")))
    return contracts.groupBy("master_uid").agg(best.alias("_b")).select(
        "master_uid",
        F.col("_b.m").alias("Sub_Medium"),
        F.col("_b.st").alias("Start_Date"),
        F.col("_b.en").alias("End_Date"),
    )


def reference_choice(person: DataFrame, excluded_orgs: tuple[str, ...] = EXCLUDED_ORGS) -> DataFrame:
    """(master_uid, Reference_Address, Reference_Type): an e-mail reference when one exists."""
    rows = _kept(person, excluded_orgs).where(_salutation().isin(*REFERENCE_SALUTATIONS))
    refs = rows.select("master_uid", F.explode("reference").alias("r"))
    not_preferred = F.when(F.col("r.reference") == PREFERRED_REFERENCE, 0).otherwise(1)
    best = F.min(F.struct(not_preferred.alias("p"), F.col("r.address").alias("a"), F.col("r.reference").alias("t")))
    return refs.groupBy("master_uid").agg(best.alias("_b")).select(
        "master_uid", F.col("_b.a").alias("Reference_Address"), F.col("_b.t").alias("Reference_Type")
    )


def priority_profile(person: DataFrame, excluded_orgs: tuple[str, ...] = EXCLUDED_ORGS) -> DataFrame:
    """Distinct private person rows with their master record's chosen medium and reference.

    Person rows are made distinct first (partial aggregation collapses copies), then joined with the two
    per-master choices. These have one row per master record, so adaptive execution can split the rows of one
    that holds very many people.
    """
    people = (
        _kept(person, excluded_orgs)
        .where(_salutation().isin(*PERSON_SALUTATIONS))
        .select(
            "master_uid",
            "org_name",
            F.col("postal_address.residential_unit.postcode").alias("PLZ"),
            _salutation().alias("Anrede"),
            F.col("postal_address.recipient.first_name").alias("First_Name"),
            F.col("postal_address.residential_unit.country").alias("Country"),
        )
        .dropDuplicates()
    )
    choices = medium_choice(person, excluded_orgs).join(reference_choice(person, excluded_orgs), "master_uid", "inner")
    joined = people.join(choices, "master_uid")
    return joined.select(
        "master_uid",
        "org_name",
        "Sub_Medium",
        "Start_Date",
        "End_Date",
        "Reference_Address",
        "Reference_Type",
        "PLZ",
        "Anrede",
        "First_Name",
        "Country",
        gender_from_salutation(F.col("Anrede")).alias("Geschlecht"),
    )
