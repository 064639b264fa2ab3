"""Media-study jobs: long reach tables per title, weighted tables, the final variable table and the
per-group mode tables, plus reach and overlap figures and the comparison with customer profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leserkreis.functions.codes import AGE_CLASS_LABELS, GENDER_UNKNOWN, strip_literals
from leserkreis.functions.names import (
    case_clashes,
    columns_with_prefix,
    drop_duplicate_columns_ci,
    project_required,
    quoted,
    strip_join_suffixes,
    strip_name,
)
from leserkreis.operators import modes as M
from leserkreis.operators import profile as P
from leserkreis.operators import study as ST
from leserkreis.plans.common import REPORT_DATE, write_and_read
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables, read_delimited

# Variables of the final study table, in order.
FINAL_VARIABLES = (
    "X_lfd_ID", "X_PGEW100", "U_GG_FastCoverage", "Tageszeitung", "Wert", "X_HHGEW100", "S_GKZ_5",
    "S_Geschlecht", "S_Alter", "C_Ortsgr_BIK", "KGS_5", "KGS_3", "Altersklasse", "Geschlecht",
    "U_GG_Panel", "S_Bundesland", "M_Mediatyp", "C_v001", "C_v002",
)
# Text columns whose missing values are written as the text 'nan' (the age class stays a category).
KEEP_NULL_TEXT = ("Altersklasse",)
MODE_KEYS = ("Tageszeitung", "Geschlecht", "Altersklasse")
GENDER_DOMAIN = ("männlich", "weiblich", GENDER_UNKNOWN, "nan")

_observations: dict[str, Observation] = {}


def _reach(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ST.title_reach(t.read("print_reach"), t.read("study_basis"))


def import_study_export(spark: SparkSession, file: str, table: str, out_dir: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Write a study institute's delimited export as a table (see `read_delimited` for `schema`)."""
    return write_and_read(spark, read_delimited(spark, file, schema), table, out_dir)


def title_sample_83(spark: SparkSession, data_dir: str) -> DataFrame:
    """All group titles, long, of respondents reading a group title at level 83."""
    return ST.title_sample(Tables(spark, data_dir).read("print_reach"), 83)


def title_sample_42(spark: SparkSession, data_dir: str) -> DataFrame:
    """All group titles, long, of respondents reading a group title at level 42."""
    return ST.title_sample(Tables(spark, data_dir).read("print_reach"), 42)


def title_reader_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per group title at level 83 and 42, and whether the title needs the lower level."""
    pr = Tables(spark, data_dir).read("print_reach")
    counts = ST.readers_per_title(pr, ST.title_columns(pr), [ST.HIGH_LEVEL, ST.LOW_LEVEL])
    return counts.select(
        strip_literals(F.col("title_column"), (ST.TITLE_PREFIX,)).alias("Tageszeitung"),
        F.col("readers_83").cast("long").alias("readers_83"),
        F.col("readers_42").cast("long").alias("readers_42"),
        ((F.col("readers_83") >= 1) & (F.col("readers_83") < ST.MIN_READERS)).alias("small"),
    )


def approx_readers_per_title(spark: SparkSession, data_dir: str, lg_entries: int = 14) -> DataFrame:
    """Distinct respondents per group title at level 83 from theta sketches.

    A sketch with 2**lg_entries entries is exact below that many respondents and within about 2% above (three standard errors),
    and sketches of partitions merge, so very large studies need one pass and little memory.
    """
    pr = Tables(spark, data_dir).read("print_reach")
    cols = ST.title_columns(pr)
    long = ST.long_form(pr, [ST.ID], cols, "title_column", "value").where(F.col("value") >= ST.HIGH_LEVEL)
    return (
        long.groupBy("title_column")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg(ST.ID, lg_entries)).alias("readers_83"))
        .select(
            strip_literals(F.col("title_column"), (ST.TITLE_PREFIX,)).alias("Tageszeitung"),
            F.col("readers_83").cast("long").alias("readers_83"),
        )
        .where(F.col("readers_83") >= 1)
    )


def study_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title column of every publisher, long, NULL values kept."""
    pr = Tables(spark, data_dir).read("print_reach")
    return ST.long_form(pr, ST.RESPONDENT_COLUMNS, columns_with_prefix(pr.columns, ST.TITLE_PREFIX), "title_column", "value")


def respondent_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional keys, age class and gender label per study respondent."""
    return ST.respondent_demographics(Tables(spark, data_dir).read("study_basis"))


def title_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reader rows with adaptive threshold and respondent demographics; written as the reach table."""
    return write_and_read(spark, _reach(spark, data_dir), "title_reach", out_dir)


def _weighted(reach: DataFrame, name: str) -> DataFrame:
    """Reach rows repeated by truncated weight; rows with NULL or negative weight are counted, not written."""
    copies = ST.weight_copies(F.col(ST.WEIGHT))
    obs = Observation(name)
    _observations[name] = obs
    observed = reach.observe(obs, F.count(F.when(copies.isNull(), 1)).alias("left_out_weight"))
    return ST.replicate_by_weight(observed.withColumn("_n", copies), "_n").drop("_n")


def left_out_rows(name: str) -> int | None:
    """Rows left out for NULL or negative weight by the last write of ``name`` in this process."""
    obs = _observations.get(name)
    return None if obs is None else obs.get.get("left_out_weight")


def title_reach_weighted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reach rows repeated by truncated person weight; written as a table.

    The number of rows left out for a missing or negative weight goes to the table title_reach_weighted_left_out.
    """
    name = "title_reach_weighted"
    written = write_and_read(spark, _weighted(_reach(spark, data_dir), name), name, out_dir)
    left_out = spark.range(1).coalesce(1).select(F.lit(left_out_rows(name)).cast("long").alias("left_out_rows"))
    write_and_read(spark, left_out, f"{name}_left_out", out_dir)
    return written


def _full_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach rows with every basis column (clashing names suffixed) and the copy count ``_n``."""
    t = Tables(spark, data_dir)
    return ST.title_reach_all_columns(t.read("print_reach"), t.read("study_basis")).withColumn(
        "_n", ST.weight_copies(quoted(ST.WEIGHT + "_x"))
    )


def title_reach_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reach rows with every basis column, clashing names suffixed, repeated by weight; written as a table."""
    full = ST.replicate_by_weight(_full_unweighted(spark, data_dir), "_n").drop("_n")
    return write_and_read(spark, full, "title_reach_full", out_dir)


def normalise_types(df: DataFrame, keep_null: tuple[str, ...] = KEEP_NULL_TEXT) -> DataFrame:
    """Text columns get the text 'nan' for missing values (except ``keep_null``); numbers keep their type."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string" and f.name not in keep_null:
            out.append(F.coalesce(quoted(f.name), F.lit("nan")).alias(f.name))
        else:
            out.append(quoted(f.name))
    return df.select(*out)


def final_frame(spark: SparkSession, data_dir: str, variables: tuple[str, ...] = FINAL_VARIABLES) -> DataFrame:
    """Final variables of the reach rows before repetition, with the copy count ``_n``."""
    full = _full_unweighted(spark, data_dir)
    cleaned = drop_duplicate_columns_ci(project_required(strip_join_suffixes(full), list(variables) + ["_n"]))
    return normalise_types(cleaned).where(F.col("_n").isNotNull())


def title_reach_final(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted reach rows with the final variables; written as the final table."""
    rows = ST.replicate_by_weight(final_frame(spark, data_dir), "_n").drop("_n")
    return write_and_read(spark, rows, "title_reach_final", out_dir)


def _mode_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows that appear in the weighted table (at least one copy), with cleaned titles and KGS_2."""
    rows = final_frame(spark, data_dir).where(F.col("Altersklasse").isNotNull() & (F.col("_n") >= 1))
    return rows.withColumn("Tageszeitung", strip_literals(F.col("Tageszeitung"), ST.TITLE_GROUP_LITERALS)).withColumn(
        "KGS_2", F.substring(F.col("KGS_3"), 1, 2)
    )


def _modes_at(spark: SparkSession, data_dir: str, region_key: str, variables: tuple[str, ...] = FINAL_VARIABLES) -> DataFrame:
    rows = _mode_input(spark, data_dir)
    keys = list(MODE_KEYS) + [region_key]
    values = [c for c in variables if c not in keys]
    if region_key == "KGS_2":
        values = [c for c in values if c != "KGS_2"]
    return M.weighted_modes(rows, keys, values, weight="_n")


def title_modes_kgs2(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modes of every final variable per title, gender, age class and 2-digit regional key; written."""
    return write_and_read(spark, _modes_at(spark, data_dir, "KGS_2"), "title_modes_kgs2", out_dir)


def title_modes_kgs3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modes of every final variable per title, gender, age class and 3-digit regional key; written."""
    return write_and_read(spark, _modes_at(spark, data_dir, "KGS_3"), "title_modes_kgs3", out_dir)


def title_modes_kgs5(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modes of every final variable per title, gender, age class and 5-digit regional key; written."""
    return write_and_read(spark, _modes_at(spark, data_dir, "KGS_5"), "title_modes_kgs5", out_dir)


def _group_titles(spark: SparkSession, data_dir: str) -> list[str]:
    """Cleaned title names of the group title columns, from the schema."""
    pr = Tables(spark, data_dir).read("print_reach")
    names = [strip_name(strip_name(c, ST.TITLE_NAME_LITERALS), ST.TITLE_GROUP_LITERALS) for c in ST.title_columns(pr)]
    return list(dict.fromkeys(names))


def title_modes_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modes of weight, reading value, age and town size over every title x gender x age class x district."""
    rows = _mode_input(spark, data_dir)
    values = ["X_PGEW100", "Wert", "S_Alter", "C_Ortsgr_BIK"]
    keys = ["Tageszeitung", "Geschlecht", "Altersklasse", "KGS_5"]
    modes = M.weighted_modes(rows, keys, values, weight="_n")
    grid = M.complete_groups(
        modes,
        rows,
        {"Tageszeitung": _group_titles(spark, data_dir), "Geschlecht": GENDER_DOMAIN, "Altersklasse": AGE_CLASS_LABELS},
        observed=["Tageszeitung", "Geschlecht"],
        wide_key="KGS_5",
    )
    return grid.select(*keys, *values)


def title_modes_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted modes of reading value, age and town size per title, gender, age class and 5-digit key."""
    reach = _reach(spark, data_dir).where(F.col("Altersklasse").isNotNull())
    rows = reach.withColumn("Tageszeitung", strip_literals(F.col("Tageszeitung"), ST.TITLE_GROUP_LITERALS)).withColumn(
        "_n", ST.weight_copies(F.col(ST.WEIGHT))
    )
    keys = ["Tageszeitung", "Geschlecht", "Altersklasse", "KGS_5"]
    return M.weighted_modes(rows, keys, ["Wert", "S_Alter", "C_Ortsgr_BIK"], weight="_n")


def study_frame_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity figures of a study run, one row per metric, from one pass over respondents and one over reach rows."""
    pr = Tables(spark, data_dir).read("print_reach")
    cols = ST.title_columns(pr)
    respondents = pr.agg(F.count(F.when(ST.reads_any(cols, ST.HIGH_LEVEL), 1)).alias("respondents_83")).withColumn(
        "title_columns", F.lit(len(cols)).cast("long")
    )
    copies, title = ST.weight_copies(F.col(ST.WEIGHT)), F.col("Tageszeitung")
    in_modes = (copies >= 1) & F.col("Altersklasse").isNotNull()
    # Sets of titles are as small as the schema.
    reach = _reach(spark, data_dir).agg(
        F.count(F.lit(1)).alias("reach_rows"),
        F.size(F.collect_set(title)).cast("long").alias("reach_titles"),
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("weighted_rows"),
        F.size(F.collect_set(F.when(in_modes, strip_literals(title, ST.TITLE_GROUP_LITERALS)))).cast("long").alias("final_titles"),
    )
    long = lambda figures: figures.unpivot([], figures.columns, "metric", "value")
    return long(respondents).union(long(reach))


def study_column_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names that clash when the print and basis tables are merged and cleaned."""
    t = Tables(spark, data_dir)
    print_cols = t.read("print_reach").columns
    basis_cols = t.read("study_basis").columns
    in_print, in_basis = set(print_cols), set(basis_cols)
    names = list(dict.fromkeys(print_cols + basis_cols))
    clashing_case = {n for group in case_clashes(set(names)).values() for n in group}
    rows = []
    for n in names:
        issues = []
        if n in in_print and n in in_basis:
            issues.append("both")
        if n in clashing_case:
            issues.append("case")
        if "_x" in n or "_y" in n:
            issues.append("suffix")
        rows += [(n, n in in_print, n in in_basis, issue) for issue in issues]
    return spark.createDataFrame(rows, "name string, in_print boolean, in_basis boolean, issue string")


def weighted_reach_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers, weighted readers and weighted reach share of every title column at level 83."""
    pr = Tables(spark, data_dir).read("print_reach")
    cols = columns_with_prefix(pr.columns, ST.TITLE_PREFIX)
    w = F.col(ST.WEIGHT)
    aggs = [F.sum(w).alias("_total")]
    for c in cols:
        reads = quoted(c) >= ST.HIGH_LEVEL
        aggs += [F.count(F.when(reads, 1)).alias(f"{c}@n"), F.sum(F.when(reads, w)).alias(f"{c}@w")]
    one = pr.agg(*aggs)
    structs = [
        F.struct(F.lit(strip_name(c, (ST.TITLE_PREFIX,))).alias("Tageszeitung"),
                 quoted(f"{c}@n").cast("long").alias("readers"),
                 F.coalesce(quoted(f"{c}@w"), F.lit(0.0)).alias("weighted_readers"))
        for c in cols
    ]
    return one.select(F.col("_total"), F.explode(F.array(*structs)).alias("r")).select(
        "r.Tageszeitung", "r.readers", "r.weighted_readers",
        (F.col("r.weighted_readers") / F.col("_total")).alias("reach_share"),
    )


def title_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and weight reading both titles at level 83, for every pair of group titles.

    Only pairs that a respondent reads are formed, so the work follows the titles read, not all pairs of the schema.
    """
    pr = Tables(spark, data_dir).read("print_reach")
    names = {strip_name(c, (ST.TITLE_PREFIX,)): quoted(c) for c in ST.title_columns(pr)}
    read = F.array_compact(F.array(*[F.when(names[n] >= ST.HIGH_LEVEL, F.lit(n)) for n in sorted(names)]))
    first = pr.select(F.col(ST.WEIGHT).alias("w"), read.alias("titles")).select("w", "titles", F.posexplode("titles").alias("at", "title_a"))
    pairs = first.select("w", "title_a", F.explode(F.expr("slice(titles, at + 2, size(titles))")).alias("title_b"))
    return pairs.groupBy("title_a", "title_b").agg(
        F.count(F.lit(1)).alias("both_readers"), F.coalesce(F.sum("w"), F.lit(0.0)).alias("weighted_both")
    )


def profile_study_join(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each customer profile row with the study modes of its title group, gender, age class and district.

    The modes are written first. Their size is known then, so that Spark sends them to the profile rows, of which a few
    groups hold most, instead of sorting both sides by group.
    """
    from leserkreis.plans.profile_jobs import full_profile

    profile = full_profile(spark, data_dir, as_of)
    modes = Staging(spark, "study-modes").keep(_modes_at(spark, data_dir, "KGS_3", ("Wert", "C_Ortsgr_BIK", "S_Bundesland")).select(
        F.col("Tageszeitung").alias("_t"), F.col("Geschlecht").alias("_g"), F.col("Altersklasse").alias("_a"),
        F.col("KGS_3").alias("_k"), F.col("Wert").alias("mode_Wert"), F.col("C_Ortsgr_BIK").alias("mode_C_Ortsgr_BIK"),
        F.col("S_Bundesland").alias("mode_S_Bundesland"),
    ))
    cond = (
        (F.col("NameTageszeitungStudie") == F.col("_t")) & (F.col("Gender") == F.col("_g"))
        & (F.col("Altersklasse_Studie") == F.col("_a")) & (F.col("KGS3") == F.col("_k"))
    )
    return profile.join(modes, cond, "left").select(
        "UID", "Org_Name", "Titel", "NameTageszeitungStudie", "Gender", "Altersklasse_Studie", "KGS3",
        "mode_Wert", "mode_C_Ortsgr_BIK", "mode_S_Bundesland",
    )


def group_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader of a title group once, with district, gender, age class and person weight, named as in profiles."""
    return (
        _reach(spark, data_dir)
        .select(
            strip_literals(F.col("Tageszeitung"), ST.TITLE_GROUP_LITERALS).alias("NameTageszeitungStudie"),
            ST.ID,
            ST.WEIGHT,
            F.col("KGS_3").alias("KGS3"),
            F.col("Geschlecht").alias("Gender"),
            F.col("Altersklasse").alias("Altersklasse_Studie"),
        )
        .dropDuplicates(["NameTageszeitungStudie", ST.ID])
    )


def customer_penetration_by_region(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Active customers against weighted study readers per title group and district."""
    t = Tables(spark, data_dir)
    profile = P.attach_region(P.basic_profile(t.person(), t.read("title_regions"), as_of), t.read("postcode_regions"))
    group = ["NameTageszeitungStudie", "KGS3"]
    customers = profile.dropna(subset=group).groupBy(*group).agg(
        F.count_distinct(F.when(F.col("Status") == "aktiv", F.col("UID"))).alias("active_customers")
    )
    readers = group_readers(spark, data_dir).groupBy(*group).agg(F.sum(ST.WEIGHT).alias("weighted_readers"))
    return customers.join(readers, group, "left").select(
        *group, "active_customers", F.coalesce(F.col("weighted_readers"), F.lit(0.0)).alias("weighted_readers")
    )


def reader_profile_overlap(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Share of active customers that the study counts as readers of their title group, per title group and district.

    Customers take the weighted share of readers among respondents of the same district, gender and age class.
    penetration_index sets the mean of these shares against the share among all respondents of the district (100: as
    many readers as everywhere). Its bounds are a 95 % Wilson interval for the respondents that the shares rest on.
    """
    t = Tables(spark, data_dir)
    title, cell = "NameTageszeitungStudie", ["KGS3", "Gender", "Altersklasse_Studie"]
    active = P.full_profile(
        t.person(), t.read("title_regions"), t.read("name_birth_years"), t.read("name_genders"), t.read("postcode_regions"), as_of
    ).where(F.col("Status") == "aktiv")
    profiles = active.select("UID", "Org_Name", title, *cell).dropna().distinct().groupBy(title, *cell).agg(F.count(F.lit(1)).alias("c"))
    weight = F.col(ST.WEIGHT)
    people = (
        ST.respondent_demographics(t.read("study_basis"))
        .select(ST.ID, F.col("KGS_3").alias("KGS3"), F.col("Geschlecht").alias("Gender"), F.col("Altersklasse").alias("Altersklasse_Studie"))
        .join(ST.per_respondent(t.read("print_reach").select(ST.ID, ST.WEIGHT).where(weight > 0)), ST.ID)
    )
    cells = people.groupBy(*cell).agg(F.sum(weight).alias("w"), F.sum(weight * weight).alias("w2"))
    readers = group_readers(spark, data_dir).where(weight > 0).groupBy(title, *cell).agg(F.sum(weight).alias("r"))
    share = F.coalesce(F.col("r") / F.col("w"), F.when(F.col("w").isNotNull(), 0.0))
    covered = F.when(F.col("w").isNotNull(), F.col("c"))
    groups = profiles.join(cells, cell, "left").join(readers, [title, *cell], "left").groupBy(title, "KGS3").agg(
        F.sum("c").alias("profiles"),
        F.coalesce(F.sum(covered), F.lit(0)).alias("covered"),
        (F.sum(covered * share) / F.sum(covered)).alias("p"),
        (F.sum(covered) * F.sum(covered) / F.sum(covered * covered * F.col("w2") / (F.col("w") * F.col("w")))).alias("n"),
    )
    everyone = cells.groupBy("KGS3").agg(F.sum("w").alias("all_w"))
    usual = readers.groupBy(title, "KGS3").agg(F.sum("r").alias("all_r"))
    p, n, z = F.col("p"), F.col("n"), 1.96
    middle = p + z * z / (2 * n)
    reach = z * F.sqrt(F.greatest(p * (1 - p), F.lit(0.0)) / n + z * z / (4 * n * n))
    low = F.when(p == 0, 0.0).otherwise((middle - reach) / (1 + z * z / n))
    high = (middle + reach) / (1 + z * z / n)
    index = lambda value: F.when(F.col("all_r") > 0, 100 * value * F.col("all_w") / F.col("all_r"))
    return groups.join(everyone, "KGS3", "left").join(usual, [title, "KGS3"], "left").select(
        title, "KGS3", "profiles", "covered", p.alias("reader_share"), index(p).alias("penetration_index"),
        index(low).alias("index_low"), index(high).alias("index_high"),
    )


def rake_study_weights(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Person weights raked to gender and age-class margins.

    The target margins are the household-weighted totals of each gender and age class, scaled to the
    total person weight, so the raked person weights reproduce the household-weighted population
    structure. Respondents without an age class or without a person weight are left out.
    """
    from leserkreis.functions.codes import gender_from_code, study_age_class
    from leserkreis.operators.raking import rake

    basis = Tables(spark, data_dir).read("study_basis")
    people = basis.select(
        ST.ID,
        F.col(ST.WEIGHT),
        F.col("X_HHGEW100"),
        gender_from_code(F.col("S_Geschlecht")).alias("Geschlecht"),
        study_age_class(F.col("S_Alter")).alias("Altersklasse"),
    )
    people = people.where(F.col("Altersklasse").isNotNull() & F.col(ST.WEIGHT).isNotNull())
    per_dimension = Window.partitionBy("dimension")
    targets = None
    for dim in ("Geschlecht", "Altersklasse"):
        t = people.groupBy(F.lit(dim).alias("dimension"), F.col(dim).alias("category")).agg(
            F.sum("X_HHGEW100").alias("_hh"), F.sum(ST.WEIGHT).alias("_pw")
        )
        targets = t if targets is None else targets.unionByName(t)
    # Category share under the household weight times the dimension's total person weight.
    targets = targets.select(
        "dimension",
        "category",
        (F.col("_hh") / F.sum("_hh").over(per_dimension) * F.sum("_pw").over(per_dimension)).alias("target"),
    )
    raked = rake(spark, people, ST.WEIGHT, ["Geschlecht", "Altersklasse"], targets, tolerance)
    return raked.select(ST.ID, "Geschlecht", "Altersklasse", F.col(ST.WEIGHT).alias("weight_in"), "raked_weight")

