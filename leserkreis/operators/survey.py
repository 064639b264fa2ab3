"""Survey operators: match typed customer numbers to customers and assemble the survey delta table.

A typed number and a stored number match when their last ten characters after prefixing '00' agree
(blanks removed from the typed number). An empty typed number therefore matches every empty stored
number; that key, and responses without a number, are the hot keys of the match and are spread over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.functions.codes import number_key, survey_gp_number, typed_number_key
from leserkreis.operators.contracts import canonical_rows, explode_references
from leserkreis.operators.joins import spread_join
from leserkreis.operators.profile import PROFILE_CORE_COLUMNS, USAGE_COLUMNS
from leserkreis.sources.schemas import ANSWER_COLUMNS, NPS_TEXT_COLUMNS

# Reference entries that carry the customer number.
NUMBER_SYSTEM = "erp_msd"
NUMBER_REFERENCE = "gp_nummer"
EMPTY_KEY = "00"
MATCH_BUCKETS = 64

DELTA_COLUMNS = (
    PROFILE_CORE_COLUMNS
    + USAGE_COLUMNS
    + ["GP_Nummer"]
    + list(ANSWER_COLUMNS)
    + ["ALTERSKLASSE"]
)


def customer_numbers(person: DataFrame) -> DataFrame:
    """Distinct (uid, org_name, address) of customer-number references on canonical records, with ``_key``."""
    refs = explode_references(canonical_rows(person, excluded_orgs=None)).where(
        (F.col("system") == NUMBER_SYSTEM) & (F.col("reference") == NUMBER_REFERENCE)
    )
    return (
        refs.select("uid", "org_name", "address")
        .dropDuplicates()
        .withColumn("_key", number_key(F.col("address")))
    )


def match_numbers(survey: DataFrame, customers: DataFrame, buckets: int = MATCH_BUCKETS) -> DataFrame:
    """Left join of survey rows to customer-side rows on the number key; each response keeps all matches.

    ``customers`` must carry ``_key``. Responses with the empty key or no number are salted over
    ``buckets`` tasks; the few customer rows with the empty key are repeated per salt.
    """
    left = survey.withColumn("_key", typed_number_key(F.col("Kundennr")))
    right = customers.where(F.col("_key").isNotNull())
    return spread_join(
        left,
        right,
        ["_key"],
        "left",
        left_hot=F.col("_key").isNull() | (F.col("_key") == EMPTY_KEY),
        right_hot=F.col("_key") == EMPTY_KEY,
        salt_from=["response_id"],
        buckets=buckets,
    ).drop("_key")


def survey_customer_pairs(survey: DataFrame, person: DataFrame) -> DataFrame:
    """(response_id, Kundennr, GP_Nummer, uid, org_name) for every response and matching customer."""
    numbers = customer_numbers(person).drop("address")
    pairs = match_numbers(survey.select("response_id", "Kundennr"), numbers)
    return pairs.select(
        "response_id", "Kundennr", survey_gp_number(F.col("Kundennr")).alias("GP_Nummer"), "uid", "org_name"
    )


def check_unique_ages(age_classes: DataFrame) -> None:
    """Fail when an age appears twice in the age-class lookup (an update would be ambiguous)."""
    repeated = age_classes.groupBy("ALTER").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("age_classes.ALTER repeats; the survey age class would be ambiguous")


def survey_delta(
    survey: DataFrame,
    person: DataFrame,
    profile_usage: DataFrame,
    age_classes: DataFrame | None,
    keep_response_id: bool = False,
) -> DataFrame:
    """Survey rows matched to customers with their usage profile and survey age class.

    ``profile_usage`` is the usage profile with ``key_uid``. The customer side (numbers joined with the
    profile) is built per customer first, so the survey rows are shuffled only once, on the number key.
    With ``age_classes=None`` ALTERSKLASSE stays NULL.
    """
    numbers = customer_numbers(person).select(
        F.col("uid").alias("_n_uid"), F.col("org_name").alias("_n_org"), "_key"
    )
    customer_side = numbers.join(
        profile_usage,
        (F.col("_n_uid") == F.col("key_uid")) & (F.col("_n_org") == F.col("Org_Name")),
        "left",
    ).drop("_n_uid", "_n_org", "key_uid")
    matched = match_numbers(survey, customer_side)
    answers = [
        F.col(c) if c in NPS_TEXT_COLUMNS else F.col(c).cast("string").alias(c) for c in ANSWER_COLUMNS
    ]
    out = matched.select(
        "response_id",
        *PROFILE_CORE_COLUMNS,
        *USAGE_COLUMNS,
        survey_gp_number(F.col("Kundennr")).alias("GP_Nummer"),
        *answers,
    )
    if age_classes is None:
        out = out.withColumn("ALTERSKLASSE", F.lit(None).cast("string"))
    else:
        check_unique_ages(age_classes)
        out = update_from_lookup(
            out.withColumn("ALTERSKLASSE", F.lit(None).cast("string")),
            age_classes,
            key=("ALTER", "ALTER"),
            set_columns={"ALTERSKLASSE": "AK_SURVEYS"},
        )
    columns = (["response_id"] if keep_response_id else []) + DELTA_COLUMNS
    return out.select(*columns)


def update_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: tuple[str, str],
    set_columns: dict[str, str],
    condition_null_key: bool = True,
) -> DataFrame:
    """Set columns of ``df`` from the lookup row whose key equals the row's key; other rows keep their values.

    ``key`` is (column of df, column of lookup); ``set_columns`` maps target columns of df to lookup columns.
    Lookup keys must be unique (checked), so the row count never changes. Lookup rows with a NULL key are
    ignored when ``condition_null_key`` is set.
    """
    left_key, right_key = key
    if lookup.groupBy(right_key).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"lookup key {right_key} repeats; the update would be ambiguous")
    right = lookup.select(
        F.col(right_key).cast("string").alias("_lk"),
        *[F.col(src).alias("_new_" + dst) for dst, src in set_columns.items()],
    )
    if condition_null_key:
        right = right.where(F.col("_lk").isNotNull())
    joined = df.join(right, F.col(left_key).cast("string") == F.col("_lk"), "left")
    for dst in set_columns:
        joined = joined.withColumn(dst, F.coalesce(F.col("_new_" + dst), F.col(dst)))
    return joined.select(*df.columns)
