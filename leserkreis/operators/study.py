"""Media-study operators: title columns, long form, adaptive reading threshold, respondent
demographics, weight replication and the wide merge with the study basis.

A study row is one respondent; every title has a column ``pWTK_<publisher>_<title>[_suffix]`` with the
reading probability 0-100. Column choices are made from the schema while the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.functions.codes import gender_from_code, region_key5, strip_literals, study_age_class
from leserkreis.functions.names import columns_containing, quoted

ID = "X_lfd_ID"
WEIGHT = "X_PGEW100"
RESPONDENT_COLUMNS = [ID, WEIGHT, "U_GG_FastCoverage"]
TITLE_PREFIX = "pWTK_"
# Title groups of the publishing house whose titles the reach tables cover.
GROUP_TITLE_PARTS = ("NORDSTERN_Medien", "Hafen_Abendpost", "Hauptstadt_Morgenblatt")
# Literals removed from a title column name, in this order, to get the title name of the reach table.
TITLE_NAME_LITERALS = ("pWTK_", "_GA", "_11TA0850_GA_inkl_IKZ", "_Ztg_BZ_Region", "_01TA2000_GA")
# Literals removed further, in this order, before titles are compared with profiles or grouped for modes.
TITLE_GROUP_LITERALS = ("_11TA0850_inkl_IKZ", "_01TA2000")
# Reading levels: a reader reads at the high level; titles with few high-level readers fall back to the low one.
HIGH_LEVEL = 83
LOW_LEVEL = 42
MIN_READERS = 100
# Respondent answers taken over from the study basis into the reach table.
BASIS_ATTRIBUTES = ["X_HHGEW100", "S_GKZ_5", "S_Geschlecht", "S_Alter", "C_Ortsgr_BIK"]
REACH_COLUMNS = [
    ID, WEIGHT, "U_GG_FastCoverage", "Tageszeitung", "Wert",
    *BASIS_ATTRIBUTES, "KGS_5", "KGS_3", "Altersklasse", "Geschlecht",
]


def title_columns(wide: DataFrame, parts: Sequence[str] = GROUP_TITLE_PARTS, prefix: str = TITLE_PREFIX) -> list[str]:
    """Title columns of the publisher's groups: names starting with ``prefix`` containing one of ``parts``."""
    return columns_containing(wide.columns, parts, prefix)


def reads_any(columns: Sequence[str], level: int) -> F.Column:
    """True when some of ``columns`` is at least ``level``; NULL values never count."""
    cols = [F.coalesce(quoted(c) >= level, F.lit(False)) for c in columns]
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def long_form(wide: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """One row per row of ``wide`` and column of ``columns`` (NULL values kept); a narrow operation."""
    return wide.select(*[quoted(c) for c in ids], *[quoted(c) for c in columns]).unpivot(
        list(ids), list(columns), name_col, value_col
    )


def title_sample(print_reach: DataFrame, level: int, parts: Sequence[str] = GROUP_TITLE_PARTS) -> DataFrame:
    """All group titles, long, for respondents reading at least one group title at ``level``."""
    cols = title_columns(print_reach, parts)
    kept = print_reach.where(reads_any(cols, level))
    long = long_form(kept, RESPONDENT_COLUMNS, cols, "Tageszeitung", "value_pWTK")
    return long.withColumn("Tageszeitung", strip_literals(F.col("Tageszeitung"), (TITLE_PREFIX,)))


def readers_per_title(print_reach: DataFrame, columns: Sequence[str], levels: Sequence[int]) -> DataFrame:
    """(title_column, readers_<level> ...) in one pass over the wide table.

    Respondent ids are unique in the study table, so counting rows at a level counts respondents. The
    result has one row per title column, a size fixed by the schema.
    """
    aggs = []
    for c in columns:
        for level in levels:
            aggs.append(F.count(F.when(quoted(c) >= level, 1)).alias(f"{c}@{level}"))
    one_row = print_reach.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("title_column"), *[quoted(f"{c}@{lv}").alias(f"readers_{lv}") for lv in levels])
        for c in columns
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def per_respondent(table: DataFrame) -> DataFrame:
    """A table with a row per respondent, to join by respondent: both sides are sorted, none is sent whole to every machine.

    A few columns of a wide and well compressed table look much smaller than they are in memory, so a large study would be
    taken for a small lookup.
    """
    return table.hint("merge")


def respondent_demographics(basis: DataFrame) -> DataFrame:
    """Regional keys, age class and gender label of each respondent of the study basis."""
    kgs5 = region_key5(F.col("S_GKZ_5"))
    return basis.select(
        ID,
        kgs5.alias("KGS_5"),
        F.substring(kgs5, 1, 3).alias("KGS_3"),
        F.substring(kgs5, 1, 2).alias("KGS_2"),
        study_age_class(F.col("S_Alter")).alias("Altersklasse"),
        gender_from_code(F.col("S_Geschlecht")).alias("Geschlecht"),
    )


def title_reach(
    print_reach: DataFrame,
    basis: DataFrame,
    parts: Sequence[str] = GROUP_TITLE_PARTS,
    high: int = HIGH_LEVEL,
    low: int = LOW_LEVEL,
    min_readers: int = MIN_READERS,
    carry: str | None = None,
) -> DataFrame:
    """Long reader rows with the adaptive threshold, respondent answers and derived demographics.

    With ``carry``, every other column of the basis comes along, its name prefixed, from the same join.

    Titles with 1 to ``min_readers - 1`` respondents at ``high`` keep readers at ``low`` as well; titles
    without any reader at ``high`` get no fallback. The basis is joined while the table is still one row
    per respondent, before the long form multiplies the rows; the per-title counts are a schema-sized
    table and are broadcast.
    """
    cols = title_columns(print_reach, parts)
    counts = readers_per_title(print_reach, cols, [high]).withColumnRenamed(f"readers_{high}", "_n_high")
    carried = {carry + c: quoted(c) for c in basis.columns if c != ID} if carry else {}
    answers = basis.select(ID, *BASIS_ATTRIBUTES, *[column.alias(name) for name, column in carried.items()])
    wide = print_reach.select(*RESPONDENT_COLUMNS, *[quoted(c) for c in cols]).join(per_respondent(answers), ID, "left")
    long = long_form(wide, [*RESPONDENT_COLUMNS, *BASIS_ATTRIBUTES, *carried], cols, "title_column", "Wert")
    small = (F.col("_n_high") >= 1) & (F.col("_n_high") < min_readers)
    kept = long.join(F.broadcast(counts), "title_column", "inner").where(
        (F.col("Wert") >= high) | (small & (F.col("Wert") >= low))
    )
    kgs5 = region_key5(F.col("S_GKZ_5"))
    return kept.select(
        ID,
        WEIGHT,
        "U_GG_FastCoverage",
        strip_literals(F.col("title_column"), TITLE_NAME_LITERALS).alias("Tageszeitung"),
        "Wert",
        *BASIS_ATTRIBUTES,
        kgs5.alias("KGS_5"),
        F.substring(kgs5, 1, 3).alias("KGS_3"),
        study_age_class(F.col("S_Alter")).alias("Altersklasse"),
        gender_from_code(F.col("S_Geschlecht")).alias("Geschlecht"),
        *[quoted(name) for name in carried],
    )


def weight_copies(weight: F.Column) -> F.Column:
    """Number of copies of a row: the weight truncated toward zero (NULL for NULL or negative weights)."""
    return F.when(weight >= 0, weight.cast("int"))


def replicate_by_weight(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (0 copies: no row). Rows with NULL copies give no row."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(copies)))).drop("_copy")


def title_reach_all_columns(print_reach: DataFrame, basis: DataFrame, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Reader rows with every basis column; names present on both sides get ``_x`` (reach) and ``_y`` (basis)."""
    carry = "_basis_"
    reach = title_reach(print_reach, basis, carry=carry)
    own = [c for c in reach.columns if not c.startswith(carry)]
    other = [c for c in basis.columns if c != ID]
    clash = set(own) & set(other)
    return reach.select(
        *[quoted(c).alias(c + suffixes[0]) if c in clash else quoted(c) for c in own],
        *[quoted(carry + c).alias(c + suffixes[1] if c in clash else c) for c in other],
    )
