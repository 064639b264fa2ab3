"""Retention jobs: where subscribers come from and go to, who may leave, and who is counted twice."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.functions.codes import MEDIUM_CODES
from leserkreis.operators import identity, retention, spells
from leserkreis.operators.contracts import KEY, canonical_rows, explode_contracts
from leserkreis.plans.common import REPORT_DATE, write_and_read
from leserkreis.sources.tables import Tables


def subscriber_flow_by_year(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers per organisation and year by their best medium on 1 January and a year later; the last is before as_of."""
    contracts = explode_contracts(canonical_rows(Tables(spark, data_dir).person()))
    return retention.yearly_flow(contracts, as_of.year - 1)


def subscriber_lapse_risk(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Risk of every current subscriber to have no subscription a year later.

    The table subscriber_lapse_quality tells how well the risks of a year before sorted the customers who were held out
    of learning: area_under_roc is the share of pairs of a lapsed and a staying one in which the lapsed one had the
    higher risk (NULL without such pairs).
    """
    contracts = explode_contracts(canonical_rows(Tables(spark, data_dir).person()))
    risks, check = retention.lapse_risk(contracts, as_of)
    customers, lapsed = check.agg(F.count(F.lit(1)), F.coalesce(F.sum("lapsed"), F.lit(0))).first()
    area = None
    if 0 < lapsed < customers:
        area = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="lapsed").evaluate(check)
    quality = spark.createDataFrame([(customers, lapsed, area)], "customers long, lapsed long, area_under_roc double")
    write_and_read(spark, quality, "subscriber_lapse_quality", out_dir)
    return risks


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who exist as several customers, by name together with e-mail or postal address."""
    return identity.duplicate_customers(spark, Tables(spark, data_dir).person())


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken subscription periods of every customer and the gaps between them, to find won-back customers."""
    return spells.subscription_spells(explode_contracts(canonical_rows(Tables(spark, data_dir).person())))


def subscriber_survival(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """How long subscriptions of each ranked medium last; running ones count as not ended."""
    contracts = explode_contracts(canonical_rows(Tables(spark, data_dir).person()))
    ranked = contracts.where(contracts.medium.isin([name for name, _ in MEDIUM_CODES]))
    return spells.survival_curves(spells.subscription_spells(ranked, [*KEY, "medium"]), "medium", as_of)
