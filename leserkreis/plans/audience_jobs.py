"""Jobs that plan with the study's readers: advertising combinations, and study answers for customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leserkreis.functions.names import columns_with_prefix, quoted, strip_name
from leserkreis.operators import coverage, fusion, reach_bounds, title_sets
from leserkreis.operators import study as ST
from leserkreis.plans.common import REPORT_DATE, write_and_read
from leserkreis.plans.profile_jobs import full_profile
from leserkreis.plans.study_jobs import group_readers
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables

#: What customers and their donors are compared by, the most important first.
MATCH_FIELDS = ["NameTageszeitungStudie", "Gender", "Altersklasse_Studie", "KGS3"]


def _reads(columns: list[str]) -> dict[str, Column]:
    """Whether a respondent reads each title, by its name."""
    return {strip_name(c, (ST.TITLE_PREFIX,)): quoted(c) >= ST.HIGH_LEVEL for c in columns}


def title_best_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every number of group titles the combination that reaches the most weighted readers, each counted once."""
    people = Tables(spark, data_dir).read("print_reach")
    return coverage.best_combinations(people, _reads(ST.title_columns(people)), F.col(ST.WEIGHT))


def title_reach_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted reach of every title of the study with 95 % bounds, to tell differences between titles from chance."""
    people = Tables(spark, data_dir).read("print_reach")
    return reach_bounds.reach_bounds(people, _reads(columns_with_prefix(people.columns, ST.TITLE_PREFIX)), ST.ID, ST.WEIGHT)


def titles_read_together(spark: SparkSession, data_dir: str, least_share: float = 0.005) -> DataFrame:
    """Groups of titles, of all publishers, that `least_share` of the respondents read, to plan joint subscriptions and advertising."""
    people = Tables(spark, data_dir).read("print_reach")
    return title_sets.sets_read_together(people, _reads(columns_with_prefix(people.columns, ST.TITLE_PREFIX)), least_share)


def customer_study_fusion(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """A study respondent of the same kind for every customer profile.

    The table customer_study_fusion has every profile with all answers of its respondent.
    """
    basis = Tables(spark, data_dir).read("study_basis")
    profiles = full_profile(spark, data_dir, as_of).select("UID", "Org_Name", *MATCH_FIELDS).distinct()
    # Readers without answers in the basis have nothing to give.
    donors = group_readers(spark, data_dir).where(F.col(ST.WEIGHT) > 0).join(ST.per_respondent(basis.select(ST.ID)), ST.ID, "left_semi")
    matched = Staging(spark, "fusion").keep(fusion.assign_donors(profiles, donors, MATCH_FIELDS, ST.ID, ST.WEIGHT))
    fused = matched.join(ST.per_respondent(basis), F.col("donor_id") == F.col(ST.ID), "left").drop(ST.ID)
    write_and_read(spark, fused, "customer_study_fusion", out_dir)
    return matched
