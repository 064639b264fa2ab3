"""Customer profile jobs over the nested subscriber snapshot.

A customer is a key (uid, org_name) of canonical records (uid = master_uid) of the kept organisations.
The profile row describes the key's latest contracts in the best-ranked medium, its tenure, activity on
the reference date, private address and, in the full profile, gender and age inferred from the first name
and regional keys from the postcode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.functions.codes import after_date, utc_date
from leserkreis.operators import contracts as C
from leserkreis.operators import profile as P
from leserkreis.plans.common import REPORT_DATE, write_and_read
from leserkreis.sources.tables import Tables


def _contracts(t: Tables) -> DataFrame:
    return C.explode_contracts(C.canonical_rows(t.person()))


def person_contract_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per contract of canonical records of the kept organisations; written as the contract table."""
    t = Tables(spark, data_dir)
    rows = C.explode_contracts(C.canonical_rows(t.person()))
    return write_and_read(spark, rows, "person_contract_rows", out_dir)


def latest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key the contracts ending at its latest end date, ties and repeats kept."""
    return C.latest_contracts(_contracts(Tables(spark, data_dir)))


def best_medium_per_customer(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per key the latest end date, the best medium code ending then and the activity status."""
    return C.best_medium(_contracts(Tables(spark, data_dir)), as_of)


def customer_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key the first start in the best medium and the first start ever."""
    return C.customer_since(_contracts(Tables(spark, data_dir)))


def customer_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat private address per canonical person row of the kept organisations."""
    rows = C.canonical_rows(Tables(spark, data_dir).person())
    return C.private_addresses(rows).select(*C.KEY, *C.ADDRESS_COLUMNS)


def name_demographics(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Age and gender candidates per first name from the two name lookups."""
    t = Tables(spark, data_dir)
    return P.name_demographics(t.read("name_birth_years"), t.read("name_genders"), as_of).drop("_name")


def customer_profile_basic(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Profile rows with address, tenure, status and title region; written as the profile table."""
    t = Tables(spark, data_dir)
    profile = P.basic_profile(t.person(), t.read("title_regions"), as_of).drop("key_uid")
    return write_and_read(spark, profile, "customer_profile_basic", out_dir)


def full_profile(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.full_profile(
        t.person(),
        t.read("title_regions"),
        t.read("name_birth_years"),
        t.read("name_genders"),
        t.read("postcode_regions"),
        as_of,
    )


def customer_profile(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None
) -> DataFrame:
    """Final profile: basic profile with name demographics, regional keys and age class; written as a table."""
    return write_and_read(spark, full_profile(spark, data_dir, as_of), "customer_profile", out_dir)


def profile_with_usage(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Profile core of all organisations with the last usage of paid content and e-paper."""
    return P.profile_with_usage(Tables(spark, data_dir).person(), as_of).drop("key_uid")


def last_usage_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest paid-content and e-paper usage per (uid, org_name) over all records."""
    return P.last_usage(Tables(spark, data_dir).person())


def status_counts_by_org(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers per organisation, best medium code and status."""
    best = best_medium_per_customer(spark, data_dir, as_of)
    return best.groupBy("org_name", "AboTyp", "Status").agg(F.count(F.lit(1)).alias("customers"))


def customer_churn_by_month(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Inactive customers per organisation, month of their latest end and best medium code."""
    best = best_medium_per_customer(spark, data_dir, as_of).where(F.col("Status") == "inaktiv")
    return (
        best.withColumn("end_month", F.date_format(utc_date(F.col("max_end_dtz")), "yyyy-MM"))
        .groupBy("org_name", "end_month", "AboTyp")
        .agg(F.count(F.lit(1)).alias("ended_customers"))
    )


def _active_tenure(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    contracts = _contracts(Tables(spark, data_dir))
    best = C.best_medium(contracts, as_of).where(F.col("Status") == "aktiv")
    since = C.customer_since(contracts).where(F.col("Kundin_Seit_Erstabo").isNotNull())
    return best.join(since, C.KEY, "inner").withColumn(
        "tenure_days", F.datediff(F.lit(as_of), utc_date(F.col("Kundin_Seit_Erstabo"))).cast("long")
    )


def tenure_by_medium(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Tenure in days of active customers per organisation and best medium code."""
    return _active_tenure(spark, data_dir, as_of).groupBy("org_name", "AboTyp").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("tenure_days").alias("avg_tenure_days"),
        F.max("tenure_days").alias("max_tenure_days"),
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Approximate quartiles of active customers' tenure per organisation (rank error below 1%)."""
    q = F.percentile_approx("tenure_days", [0.25, 0.5, 0.75], 1000)
    return (
        _active_tenure(spark, data_dir, as_of)
        .groupBy("org_name")
        .agg(q.alias("_q"))
        .select(
            "org_name",
            F.col("_q")[0].cast("long").alias("q25_days"),
            F.col("_q")[1].cast("long").alias("median_days"),
            F.col("_q")[2].cast("long").alias("q75_days"),
        )
    )


def active_not_started(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Active customers whose latest contracts have not started by the reference date."""
    contracts = _contracts(Tables(spark, data_dir))
    return C.not_started_latest(contracts, C.best_medium(contracts, as_of), as_of)


def contract_date_profile(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Missing ends, open-end sentinels and future starts per organisation and medium."""
    contracts = _contracts(Tables(spark, data_dir))
    end_day = utc_date(F.col("end_dtz"))
    return contracts.groupBy("org_name", "medium").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.col("end_dtz").isNull(), 1)).alias("no_end"),
        F.count(F.when(end_day == F.lit(dt.date(9999, 12, 30)), 1)).alias("open_9999"),
        F.count(F.when(end_day == F.lit(dt.date(2099, 12, 31)), 1)).alias("open_2099"),
        F.count(F.when(after_date(F.col("start_dtz"), as_of), 1)).alias("future_start"),
    )


def customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers and active customers per title group, gender, age class and district of the profile."""
    profile = full_profile(spark, data_dir, as_of)
    keys = ["NameTageszeitungStudie", "Gender", "Altersklasse_Studie", "KGS3"]
    per_customer = profile.groupBy(*keys, "UID", "Org_Name").agg(
        F.max(F.when(F.col("Status") == "aktiv", 1).otherwise(0)).alias("_active")
    )
    return per_customer.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_active").cast("long").alias("active")
    )


def region_lookup_preview(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """The first ``rows`` rows of the postcode lookup, in postcode order so the preview is repeatable."""
    lookup = Tables(spark, data_dir).read("postcode_regions")
    return lookup.orderBy("PLZ", "KGS").limit(rows)


# Organisations whose subscribers a campaign may address; whatever is not listed stays out.
CAMPAIGN_ORGS = ("ruhr_medien", "spree_medien", "hafen_verlag", "harz_medien", "thue_medien", "elbe_medien")


def campaign_audience(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, orgs: tuple[str, ...] = CAMPAIGN_ORGS, out_dir: str | None = None
) -> DataFrame:
    """E-mail addresses of customers with a running contract for an allowed title, each address once.

    Allowed are the listed organisations and the titles of title_regions. The table campaign_left_out tells which
    other organisations and title codes occur, with their customers.
    """
    t = Tables(spark, data_dir)
    customers = t.person().where("uid = master_uid").select("uid", "org_name", "sub", "reference")
    titles = t.read("title_regions").select(F.col("Titel").alias("title"))
    contracts = customers.select("uid", "org_name", F.explode("sub").alias("c")).select("uid", "org_name", "c.*")
    allowed = F.coalesce(F.col("org_name").isin(*orgs), F.lit(False))
    running = (utc_date(F.col("start_dtz")) <= F.lit(as_of)) & (utc_date(F.col("end_dtz")) > F.lit(as_of))
    keys = contracts.where(allowed & running).join(titles, "title", "left_semi").select("uid", "org_name").distinct()
    references = customers.where(allowed).select("uid", "org_name", F.explode("reference").alias("r")).where("r.reference = 'email'")
    emails = references.select("uid", "org_name", F.lower(F.regexp_replace("r.address", r"^\s+|\s+$", "")).alias("email"))
    audience = (
        emails.where("email != ''").join(keys, ["uid", "org_name"], "left_semi")
        .groupBy("email").agg(F.min("uid").alias("uid"), F.count_distinct("uid").alias("customers"))
    )
    counted = lambda rows, kind, value: rows.groupBy(F.lit(kind).alias("kind"), F.col(value).alias("value")).agg(F.count_distinct("uid").alias("customers"))
    left_out = counted(customers.where(~allowed), "organisation", "org_name").union(counted(contracts.join(titles, "title", "left_anti"), "title", "title"))
    write_and_read(spark, left_out, "campaign_left_out", out_dir)
    return write_and_read(spark, audience, "campaign_audience", out_dir)
