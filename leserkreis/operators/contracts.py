"""Operators on the nested subscriber snapshot: canonical records, contracts, latest contracts, best medium.

A customer is a key (uid, org_name). Canonical records have uid = master_uid; all rows of a key pool their
contracts. The latest end date L of a key is the latest non-NULL contract end; the best medium code B is
the least rank code among contracts ending at L.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leserkreis.functions.codes import active_status, after_date, medium_code, medium_name

KEY = ["uid", "org_name"]
# Service units that customer profiles leave out.
EXCLUDED_ORGS = ("service_desk", "post_partner")
CONTRACT_FIELDS = ["start_dtz", "end_dtz", "medium", "title", "role"]
ADDRESS_COLUMNS = ["Strasse", "Hausnummer", "PLZ", "Stadt", "Land", "Vorname", "Name", "Anrede_GP"]


def canonical_rows(person: DataFrame, excluded_orgs: tuple[str, ...] | None = EXCLUDED_ORGS) -> DataFrame:
    """Rows with uid = master_uid of a known organisation outside ``excluded_orgs``.

    ``excluded_orgs=None`` keeps every organisation and NULL org_name as well.
    """
    cond = F.col("uid") == F.col("master_uid")
    if excluded_orgs is not None:
        cond = cond & F.col("org_name").isNotNull()
        if excluded_orgs:
            cond = cond & ~F.col("org_name").isin(*excluded_orgs)
    return person.where(cond)


def explode_contracts(rows: DataFrame) -> DataFrame:
    """One row per contract element: uid, master_uid, org_name and the contract fields.

    Empty or NULL arrays give no row; repeated person rows give repeated contract rows.
    """
    return rows.select("uid", "master_uid", "org_name", F.explode("sub").alias("c")).select(
        "uid", "master_uid", "org_name", *[F.col("c." + f).alias(f) for f in CONTRACT_FIELDS]
    )


def explode_references(rows: DataFrame) -> DataFrame:
    return rows.select("uid", "master_uid", "org_name", F.explode("reference").alias("r")).select(
        "uid", "master_uid", "org_name", "r.system", "r.reference", "r.address"
    )


def explode_usage(rows: DataFrame) -> DataFrame:
    return rows.select("uid", "master_uid", "org_name", F.explode("product_usage").alias("u")).select(
        "uid", "master_uid", "org_name", "u.medium", "u.last_usage"
    )


def latest_end(contracts: DataFrame) -> DataFrame:
    """(uid, org_name, max_end_dtz) for keys with at least one non-NULL end date."""
    return (
        contracts.where(F.col("end_dtz").isNotNull())
        .groupBy(*KEY)
        .agg(F.max("end_dtz").alias("max_end_dtz"))
    )


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts ending at their key's latest end date, ties and repeats kept.

    Joined on (uid, org_name, end date): rows of one key spread over as many tasks as it has end dates,
    and only contracts that are part of the result meet in one task.
    """
    latest = latest_end(contracts).withColumnRenamed("max_end_dtz", "end_dtz")
    return contracts.join(latest, KEY + ["end_dtz"], "inner").select(
        *KEY, F.col("end_dtz").alias("max_end_dtz"), *CONTRACT_FIELDS
    )


def best_medium(contracts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per key: max_end_dtz, AboTyp (least rank code ending then) and Status.

    A single aggregation: the maximum of (end date, negated code) gives the latest end and, among
    contracts ending then, the least code. Partial aggregation collapses hot keys before the shuffle.
    """
    code = medium_code(F.col("medium"))
    best = F.max(
        F.when(
            F.col("end_dtz").isNotNull(),
            F.struct(F.col("end_dtz").alias("end"), (-code.cast("int")).alias("neg_code")),
        )
    )
    return (
        contracts.groupBy(*KEY)
        .agg(best.alias("_best"))
        .where(F.col("_best").isNotNull())
        .select(
            *KEY,
            F.col("_best.end").alias("max_end_dtz"),
            (-F.col("_best.neg_code")).cast("string").alias("AboTyp"),
            active_status(F.col("_best.end"), as_of).alias("Status"),
        )
    )


def medium_summary(contracts: DataFrame) -> DataFrame:
    """One row per (uid, org_name, medium): latest end, title and role at that end, first start.

    ``_title`` / ``_role`` hold the largest non-NULL title / role among the medium's contracts ending at
    its latest end. Partial aggregation keeps the shuffle at one row per key and medium per task.
    """
    return contracts.groupBy(*KEY, "medium").agg(
        F.max("end_dtz").alias("m_end"),
        F.max(F.struct("end_dtz", "title")).alias("_t"),
        F.max(F.struct("end_dtz", "role")).alias("_r"),
        F.min("start_dtz").alias("m_first_start"),
    )


def profile_media(contracts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per key, one row per medium among the latest contracts that carries the best code.

    Columns: uid, org_name, Medium, Titel, Role, max_end_dtz, AboTyp, Status, Kundin_Seit_Medium,
    Kundin_Seit_Erstabo. Titel and Role are independent maxima over the latest contracts of that medium.
    Kundin_Seit_Medium is the first start over all contracts of the best medium's name (NULL for code 9);
    Kundin_Seit_Erstabo the first start over all contracts. The window runs over at most one row per
    medium of a key, so a key with very many contracts does not weigh on one task.
    """
    key = Window.partitionBy(*KEY)
    summary = medium_summary(contracts).withColumn("_code", medium_code(F.col("medium")))
    ranked = (
        summary.withColumn("max_end_dtz", F.max("m_end").over(key))
        .withColumn("AboTyp", F.min(F.when(F.col("m_end") == F.col("max_end_dtz"), F.col("_code"))).over(key))
        .withColumn("Kundin_Seit_Erstabo", F.min("m_first_start").over(key))
        .withColumn(
            "Kundin_Seit_Medium",
            F.min(F.when(F.col("medium") == medium_name(F.col("AboTyp")), F.col("m_first_start"))).over(key),
        )
    )
    return ranked.where(
        (F.col("m_end") == F.col("max_end_dtz")) & (F.col("_code") == F.col("AboTyp"))
    ).select(
        *KEY,
        F.col("medium").alias("Medium"),
        F.col("_t.title").alias("Titel"),
        F.col("_r.role").alias("Role"),
        "max_end_dtz",
        "AboTyp",
        active_status(F.col("max_end_dtz"), as_of).alias("Status"),
        "Kundin_Seit_Medium",
        "Kundin_Seit_Erstabo",
    )


def customer_since(contracts: DataFrame) -> DataFrame:
    """(uid, org_name, Kundin_Seit_Medium, Kundin_Seit_Erstabo) for every key with a contract."""
    key = Window.partitionBy(*KEY)
    summary = medium_summary(contracts).withColumn("_code", medium_code(F.col("medium")))
    ranked = (
        summary.withColumn("_L", F.max("m_end").over(key))
        .withColumn("_B", F.min(F.when(F.col("m_end") == F.col("_L"), F.col("_code"))).over(key))
    )
    return ranked.groupBy(*KEY).agg(
        F.min(F.when(F.col("medium") == medium_name(F.col("_B")), F.col("m_first_start"))).alias(
            "Kundin_Seit_Medium"
        ),
        F.min("m_first_start").alias("Kundin_Seit_Erstabo"),
    )


def private_addresses(rows: DataFrame) -> DataFrame:
    """Flat address of rows with a residential unit id and no company (a NULL address drops the row)."""
    unit = "postal_address.residential_unit."
    rec = "postal_address.recipient."
    return rows.where(F.col(unit + "id").isNotNull() & F.col(rec + "company").isNull()).select(
        *KEY,
        F.col(unit + "street").alias("Strasse"),
        F.col(unit + "house_number").alias("Hausnummer"),
        F.col(unit + "postcode").alias("PLZ"),
        F.col(unit + "town").alias("Stadt"),
        F.col(unit + "country").alias("Land"),
        F.col(rec + "first_name").alias("Vorname"),
        F.col(rec + "last_name").alias("Name"),
        F.col(rec + "salutation").alias("Anrede_GP"),
    )


def not_started_latest(contracts: DataFrame, best: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active keys whose latest contracts all start after ``as_of`` or have no start.

    Columns: uid, org_name, max_end_dtz, first_latest_start (earliest non-NULL start among them).
    """
    latest = latest_contracts(contracts)
    started = F.when(F.col("start_dtz").isNotNull() & ~after_date(F.col("start_dtz"), as_of), 1)
    per_key = latest.groupBy(*KEY).agg(
        F.count(started).alias("_started"),
        F.min("start_dtz").alias("first_latest_start"),
    )
    active = best.where(F.col("Status") == "aktiv").select(*KEY, "max_end_dtz")
    return active.join(per_key.where(F.col("_started") == 0), KEY, "inner").select(
        *KEY, "max_end_dtz", "first_latest_start"
    )
