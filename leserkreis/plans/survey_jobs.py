"""Survey jobs: match satisfaction-survey responses to customers, refresh and publish the survey tables,
and report recommendation scores and match quality.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leserkreis.functions.codes import nps_class_counts, nps_score, utc_date
from leserkreis.operators import master_data as MD
from leserkreis.operators import profile as P
from leserkreis.operators import survey as S
from leserkreis.operators.changes import table_changes
from leserkreis.operators.contracts import KEY, canonical_rows, explode_contracts
from leserkreis.operators.spells import Z, state_on_day
from leserkreis.plans.common import REPORT_DATE, write_and_read
from leserkreis.session import table_folder
from leserkreis.sources.schemas import ANSWER_COLUMNS
from leserkreis.sources.sinks import complete_versions, write_replace
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables

DELTA_TABLE = "survey_delta"
MAIN_TABLE = "survey_main"
BENCHMARK_TABLE = "survey_benchmark"

#: Columns of the reporting table: no names, addresses, customer numbers, usage dates or remarks.
REPORT_COLUMNS = [
    "response_id", "Org_Name", "Titel", "Medium", "Role", "Status", *(c for c in ANSWER_COLUMNS if not c.endswith("_ZUS")), "ALTERSKLASSE",
    "STANDORT", "STANDORT_ORDER", "TITEL_ORDER", "MEDIUM_ORDER", *MD.INVITATION_COLUMNS, "GEO_KOORDINATE",
]

# Valid answer ranges: recommendation 0-10, age 14-99, ratings 1-6, yes/no flags 0-1; a response
# received more than seven days after submission is late.
NPS_RANGE = (0, 10)
AGE_RANGE = (14, 99)
RATING_RANGE = (1, 6)
FLAG_RANGE = (0, 1)
LATE_AFTER = dt.timedelta(days=7)

#: End of the reporting period before the current one.
LAST_REPORT_DATE = dt.date(2026, 3, 31)


def _delta(spark: SparkSession, data_dir: str, as_of: dt.date, with_age_class: bool = True, keep_response_id: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    person = t.person()
    return S.survey_delta(
        t.survey(),
        person,
        P.profile_with_usage(person, as_of),
        t.read("age_classes") if with_age_class else None,
        keep_response_id=keep_response_id,
    )


def survey_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey response with each customer whose number matches its typed number."""
    t = Tables(spark, data_dir)
    return S.survey_customer_pairs(t.survey(), t.person())


def survey_delta_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Rebuild the survey delta table as a whole (columns by name, in the published order)."""
    path = f"{table_folder(spark, out_dir, data_dir)}/{DELTA_TABLE}"
    return spark.read.parquet(write_replace(_delta(spark, data_dir, as_of), path, columns=S.DELTA_COLUMNS))


def survey_age_class_update(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Set ALTERSKLASSE of the delta as first written, without age classes, from the age lookup, as one new table version.

    An age that repeats in the lookup ends the job before any table changes. Readers never see the delta without classes.
    """
    ages = Tables(spark, data_dir).read("age_classes")
    S.check_unique_ages(ages)
    path = f"{table_folder(spark, out_dir, data_dir)}/{DELTA_TABLE}"
    first = Staging(spark, "delta-without-ages").keep(_delta(spark, data_dir, as_of, with_age_class=False))
    updated = S.update_from_lookup(first, ages, key=("ALTER", "ALTER"), set_columns={"ALTERSKLASSE": "AK_SURVEYS"})
    return spark.read.parquet(write_replace(updated, path, columns=S.DELTA_COLUMNS))


def survey_delta_publish(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Refresh the delta, then make it the main survey table.

    The previous main table stays as the backup (`leserkreis.sources.read_backup`). Both change in the moment
    the new version is complete, so a failure at any point leaves both as they were.
    """
    delta = survey_delta_refresh(spark, data_dir, as_of, out_dir)
    return spark.read.parquet(write_replace(delta, f"{table_folder(spark, out_dir, data_dir)}/{MAIN_TABLE}"))


def survey_table_changes(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, last: dt.date = LAST_REPORT_DATE) -> DataFrame:
    """What a new report date changes in the survey table, for a look before it is published.

    Compares the table as of `last`, with the responses received by the end of that day (UTC), with the one as of
    `as_of`: one row per response and matched customer that is new, gone or different, with the columns that differ.
    """
    t = Tables(spark, data_dir)
    person, survey, ages = t.person(), t.survey(), t.read("age_classes")
    end = F.timestamp_seconds(F.lit(((last - dt.date(1970, 1, 1)).days + 1) * 86400))
    before, after = (
        S.survey_delta(responses, person, P.profile_with_usage(person, day), ages, keep_response_id=True)
        for responses, day in ((survey.where(F.col("received_at") < end), last), (survey, as_of))
    )
    return table_changes(before, after, ["response_id", "UID", "Org_Name"])


def survey_benchmark_publish(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Freeze the main survey table as the benchmark table that later results are compared with.

    Publishes the main table first where there is none yet. Later publications leave the benchmark as it is.
    """
    root = table_folder(spark, out_dir, data_dir)
    published = complete_versions(spark, f"{root}/{MAIN_TABLE}")
    main = spark.read.parquet(published[-1]) if published else survey_delta_publish(spark, data_dir, as_of, out_dir)
    return spark.read.parquet(write_replace(main, f"{root}/{BENCHMARK_TABLE}"))


def with_master_data(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Survey delta with response_id and the columns of the master-data lookups."""
    t = Tables(spark, data_dir)
    delta = _delta(spark, data_dir, as_of, keep_response_id=True)
    answered = MD.answered_invitations(t.read("survey_invitations"), t.survey())
    return MD.attach_master_data(delta, answered, t.read("survey_titles"), t.read("survey_media"), t.read("place_points"))


def survey_update_from_lookups(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Survey delta with site, report order, campaign, channel and geo point filled from the master data."""
    return with_master_data(spark, data_dir, as_of).drop("response_id")


def survey_report_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Replace the reporting table: answers with master data and without names, addresses, numbers and remarks.

    Rows that differ only in what is left out become one.
    """
    rows = with_master_data(spark, data_dir, as_of).select(*REPORT_COLUMNS).distinct()
    return write_and_read(spark, rows, "survey_report", out_dir)


def survey_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and recommendation score per campaign and channel of the invitations."""
    t = Tables(spark, data_dir)
    group = ["KAMPAGNE", "KANAL"]
    invitations = t.read("survey_invitations").dropDuplicates(["invitation_id"])
    answers = t.survey().select("response_id", "NPS").dropDuplicates(["response_id"])
    answered = MD.answered_invitations(invitations, t.survey(), group).join(answers, "response_id")
    sent = invitations.select(*group, F.lit(1).alias("sent"), F.lit(0).alias("came"), F.lit(None).cast("int").alias("NPS"))
    came = answered.select(*group, F.lit(0).alias("sent"), F.lit(1).alias("came"), F.when(F.col("NPS").between(*NPS_RANGE), F.col("NPS")).alias("NPS"))
    promoter, detractor = nps_class_counts(F.col("NPS"))
    counts = sent.union(came).groupBy(*group).agg(
        F.sum("sent").alias("invitations"), F.sum("came").alias("responses"), F.count("NPS").alias("answers"),
        F.sum(promoter).alias("promoters"), F.sum(detractor).alias("detractors"),
    )
    score = F.when(F.col("answers") > 0, nps_score(F.col("promoters"), F.col("detractors"), F.col("answers")))
    return counts.select(*group, "invitations", "responses", (F.col("responses") / F.col("invitations")).alias("response_rate"), score.alias("nps"))


def response_organisations(t: Tables) -> DataFrame:
    """(response_id, org_name) of the organisations whose customers a response matches, each pair once.

    Responses without a number, or with one of blanks only, match none.
    """
    numbered = t.survey().dropDuplicates(["response_id"]).where(F.trim("Kundennr") != "")
    return S.survey_customer_pairs(numbered, t.person()).where("org_name is not null").select("response_id", "org_name").distinct()


def survey_state_at_answer(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """What the customers behind each response subscribed to on the day they answered, and whether they have left since."""
    t = Tables(spark, data_dir)
    responses = t.survey().dropDuplicates(["response_id"]).where(F.trim("Kundennr") != "")
    customers = canonical_rows(t.person())
    matched = S.survey_customer_pairs(responses, customers).where("uid is not null").select("response_id", *KEY).distinct()
    pairs = matched.join(responses.select("response_id", "NPS", utc_date(F.col("submitted_at")).alias("day")), "response_id")
    return state_on_day(pairs, explode_contracts(customers), as_of).drop("day")


#: The first day after the benchmark period.
BENCHMARK_END = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def survey_benchmark_comparison(spark: SparkSession, data_dir: str, benchmark_end: dt.datetime = BENCHMARK_END) -> DataFrame:
    """Mean answers before and since `benchmark_end` per organisation and question, with 95 % bounds of the change.

    A change is more than chance where its bounds do not include zero.
    """
    t = Tables(spark, data_dir)
    responses = t.survey().dropDuplicates(["response_id"])
    questions = ["NPS", *(c for c in responses.columns if c == "BEW_GES" or c.startswith("BEW_ASP_"))]
    current = (F.unix_micros("received_at") >= int(benchmark_end.timestamp()) * 1_000_000).alias("current")
    answers = responses.select("response_id", current, *questions).unpivot(["response_id", "current"], questions, "question", "answer")
    valid = F.when(F.col("question") == "NPS", F.col("answer").between(*NPS_RANGE)).otherwise(F.col("answer").between(*RATING_RANGE))
    rows = answers.where(valid).join(response_organisations(t), "response_id", "left")
    old, new = (F.when(F.col("current") == is_new, F.col("answer")) for is_new in (False, True))
    stats = rows.groupBy("org_name", "question").agg(
        F.count(old).alias("benchmark_answers"), F.avg(old).alias("benchmark_mean"), F.var_samp(old).alias("v1"),
        F.count(new).alias("current_answers"), F.avg(new).alias("current_mean"), F.var_samp(new).alias("v2"),
    ).where("benchmark_answers >= 2 and current_answers >= 2")
    change = F.col("current_mean") - F.col("benchmark_mean")
    reach = Z * F.sqrt(F.col("v1") / F.col("benchmark_answers") + F.col("v2") / F.col("current_answers"))
    return stats.select(
        "org_name", "question", "benchmark_answers", "benchmark_mean", "current_answers", "current_mean",
        change.alias("change"), (change - reach).alias("low"), (change + reach).alias("high"),
    )


def _nps_table(rows: DataFrame, group: str) -> DataFrame:
    promoter, detractor = nps_class_counts(F.col("_nps"))
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(promoter).cast("long").alias("promoters"),
        F.sum(detractor).cast("long").alias("detractors"),
    )
    return agg.withColumn("nps", nps_score(F.col("promoters"), F.col("detractors"), F.col("responses")))


def nps_by_title(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Net promoter score per title of the matched profile; a response counts once per title."""
    delta = _delta(spark, data_dir, as_of, keep_response_id=True).where(F.col("NPS").isNotNull())
    rows = delta.select("response_id", "Titel", F.col("NPS").cast("int").alias("_nps")).dropDuplicates(["response_id", "Titel"])
    return _nps_table(rows, "Titel")


def nps_by_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score per survey age class, each response once."""
    t = Tables(spark, data_dir)
    ages = t.read("age_classes")
    S.check_unique_ages(ages)
    responses = t.survey().where(F.col("NPS").isNotNull()).dropDuplicates(["response_id"])
    lookup = ages.select(F.col("ALTER").alias("_a"), F.col("AK_SURVEYS").alias("age_class"))
    rows = responses.join(lookup, F.col("ALTER").cast("string") == F.col("_a"), "left").select(
        "age_class", F.col("NPS").alias("_nps")
    )
    return _nps_table(rows, "age_class")


def survey_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between submission and receipt of the responses of every organisation, to set the window for late ones.

    days is the least whole number of days after submission within which the response had arrived. A response
    counts in every organisation whose customers it matches; without a number or a match its org_name is NULL.
    """
    t = Tables(spark, data_dir)
    day = 86_400_000_000
    waited = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    responses = t.survey().dropDuplicates(["response_id"])
    days = responses.select("response_id", F.greatest(F.lit(0), F.ceil(waited / F.lit(day))).cast("int").alias("days"))
    counts = days.join(response_organisations(t), "response_id", "left").groupBy("org_name", "days").agg(F.count(F.lit(1)).alias("responses"))
    so_far = Window.partitionBy("org_name").orderBy("days")
    share = F.sum("responses").over(so_far) / F.sum("responses").over(Window.partitionBy("org_name"))
    return counts.select("org_name", "days", "responses", share.alias("share_within"))


def survey_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the free-text remarks, with the responses that use them and their mean recommendation score.

    A word is a run of letters, combining marks and digits, in lower case. A response counts once per word and remark.
    """
    remarks = ["NPS_POS_ZUS", "NPS_NEG_ZUS"]
    responses = Tables(spark, data_dir).survey().select("response_id", "NPS", *remarks).dropDuplicates(["response_id"])
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    used = responses.unpivot(["response_id", "NPS"], remarks, "remark", "text").select(
        "remark", "NPS", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word")
    )
    return used.groupBy("remark", "word").agg(F.count(F.lit(1)).alias("responses"), F.avg("NPS").alias("mean_nps"))


def survey_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission day: responses, empty numbers, and responses matching no, one or several customers."""
    t = Tables(spark, data_dir)
    responses = t.survey().select("response_id", "Kundennr", "submitted_at").dropDuplicates(["response_id"])
    per_key = (
        S.customer_numbers(t.person())
        .groupBy("_key")
        .agg(F.count_distinct(F.struct("uid", "org_name")).alias("_customers"))
    )
    matched = S.match_numbers(responses, per_key)
    customers = F.coalesce(F.col("_customers"), F.lit(0))
    empty = F.col("Kundennr").isNull() | (F.col("Kundennr") == "")
    return (
        matched.withColumn("submit_date", utc_date(F.col("submitted_at")))
        .groupBy("submit_date")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(empty, 1)).alias("empty_number"),
            F.count(F.when(~empty & (customers == 0), 1)).alias("unmatched"),
            F.count(F.when(~empty & (customers == 1), 1)).alias("one_customer"),
            F.count(F.when(~empty & (customers > 1), 1)).alias("several_customers"),
        )
    )


def gp_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers carried by more than one canonical customer."""
    numbers = S.customer_numbers(Tables(spark, data_dir).person()).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    )
    per_key = numbers.select(F.col("_key").alias("gp_norm"), "uid", "org_name").dropDuplicates()
    return (
        per_key.groupBy("gp_norm")
        .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_set("uid")).alias("uids"))
        .where(F.col("customers") > 1)
    )


def empty_number_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with an empty number, customers with an empty number, and the spurious pairs they form."""
    t = Tables(spark, data_dir)
    surveys = t.survey().where(F.col("Kundennr") == "").select(F.lit("s").alias("side"), F.lit(1).alias("n"))
    customers = (
        S.customer_numbers(t.person())
        .where(F.col("address") == "")
        .select("uid", "org_name")
        .dropDuplicates()
        .select(F.lit("c").alias("side"), F.lit(1).alias("n"))
    )
    both = surveys.unionByName(customers)
    s = F.coalesce(F.sum(F.when(F.col("side") == "s", F.col("n"))), F.lit(0)).cast("long")
    c = F.coalesce(F.sum(F.when(F.col("side") == "c", F.col("n"))), F.lit(0)).cast("long")
    return both.agg(s.alias("empty_survey_responses"), c.alias("empty_reference_customers")).withColumn(
        "spurious_pairs", F.col("empty_survey_responses") * F.col("empty_reference_customers")
    )


def problem_labels(survey: DataFrame) -> F.Column:
    """Array with one entry per check of a response: the problem's label, or NULL when the check passes.

    NULL answers are never problems. The checks read the schema to find the rating and flag columns.
    """

    def outside(col: str, bounds: tuple[int, int]) -> F.Column:
        return F.col(col).isNotNull() & ((F.col(col) < bounds[0]) | (F.col(col) > bounds[1]))

    def any_outside(cols: list[str], bounds: tuple[int, int]) -> F.Column:
        cond = F.lit(False)
        for c in cols:
            cond = cond | outside(c, bounds)
        return cond

    ratings = [c for c in survey.columns if c == "BEW_GES" or c.startswith("BEW_ASP_")]
    int_types = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    flags = [
        f.name for f in survey.schema.fields
        if (f.name.startswith("KINDER_HH_") or f.name.startswith("KANAL_WUNSCH_")) and isinstance(f.dataType, int_types)
    ]
    late = F.unix_micros("received_at") - F.unix_micros("submitted_at") > LATE_AFTER // dt.timedelta(microseconds=1)
    return F.array(
        F.when(outside("NPS", NPS_RANGE), F.lit("nps")),
        F.when(outside("ALTER", AGE_RANGE), F.lit("age")),
        F.when(any_outside(ratings, RATING_RANGE), F.lit("rating")),
        F.when(any_outside(flags, FLAG_RANGE), F.lit("flag")),
        F.when(late, F.lit("late")),
    )


def has_problem(survey: DataFrame, ignore: str = "") -> F.Column:
    """Whether a response has any problem but the one called `ignore`."""
    return F.exists(problem_labels(survey), lambda p: p.isNotNull() & (p != ignore))


def invalid_answers(survey: DataFrame) -> DataFrame:
    """(response_id, problem) for every out-of-range answer of the responses, each of which occurs once."""
    return survey.select("response_id", F.explode(problem_labels(survey)).alias("problem")).where(F.col("problem").isNotNull())


def survey_invalid_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine responses with out-of-range answers; clean responses are written apart from them."""
    responses = Staging(spark, "responses").keep(Tables(spark, data_dir).survey().dropDuplicates(["response_id"]))
    root = table_folder(spark, out_dir)
    write_replace(responses.where(has_problem(responses)), f"{root}/survey_quarantine")
    write_replace(responses.where(~has_problem(responses)), f"{root}/survey_clean")
    return write_and_read(spark, invalid_answers(responses), "survey_problems", out_dir)


# Service ratings whose effect on the recommendation score the key-driver analysis estimates.
DRIVER_COLUMNS = ("BEW_ASP_01", "BEW_ASP_04", "BEW_ASP_06", "BEW_ASP_08", "BEW_ASP_09",
                  "BEW_ASP_10", "BEW_ASP_11", "BEW_ASP_12", "BEW_ASP_14")


def nps_key_drivers(spark: SparkSession, data_dir: str, drivers: tuple[str, ...] = DRIVER_COLUMNS) -> DataFrame:
    """Least-squares effect of each service rating on the recommendation score.

    The cluster computes the normal equations (sums of products of the regressors, exact as integers) in
    one aggregation; only the (k+1) x (k+1) system reaches the driver, where it is solved. A singular
    system has no unique fit and gives no rows.
    """
    survey = Tables(spark, data_dir).survey().dropDuplicates(["response_id"])
    used = survey.where(F.col("NPS").isNotNull())
    for c in drivers:
        used = used.where(F.col(c).isNotNull())
    xs = [F.lit(1).cast("long")] + [F.col(c).cast("long") for c in drivers]
    y = F.col("NPS").cast("long")
    k = len(xs)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    stats = used.agg(F.count(F.lit(1)).alias("n"), *sums).collect()[0]
    schema = "term string, coefficient double, responses bigint"
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = float(stats[f"xx_{i}_{j}"] or 0)
        xty[i] = float(stats[f"xy_{i}"] or 0)
    if np.linalg.matrix_rank(xtx) < k:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(xtx, xty)
    terms = ["intercept"] + list(drivers)
    return spark.createDataFrame([(terms[i], float(beta[i]), n) for i in range(k)], schema)
