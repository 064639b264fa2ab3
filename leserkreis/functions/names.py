"""Plan-time helpers on column names.

Wide study tables carry one column per title or survey variable; these helpers choose, rename and
de-duplicate columns from ``df.columns`` while the plan is built. They read only the schema, never data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str):
    """Column reference that is safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_containing(columns: Iterable[str], parts: Iterable[str], prefix: str = "") -> list[str]:
    """Names starting with ``prefix`` that contain any of ``parts`` (substring, case-sensitive), in order."""
    parts = tuple(parts)
    return [c for c in columns if c.startswith(prefix) and any(p in c for p in parts)]


def columns_with_prefix(columns: Iterable[str], prefix: str) -> list[str]:
    return [c for c in columns if c.startswith(prefix)]


def strip_name(name: str, literals: Iterable[str]) -> str:
    """Remove each literal everywhere in ``name``, in the given order."""
    for literal in literals:
        name = name.replace(literal, "")
    return name


def select_first_of_equal(df: DataFrame, new_names: list[str], casefold: bool = False) -> DataFrame:
    """Rename every column position to ``new_names`` and keep only the first of equal new names."""
    first: dict[str, int] = {}
    for place, new in enumerate(new_names):
        first.setdefault(new.lower() if casefold else new, place)
    # Names that differ in case only are ambiguous to Spark, so columns are picked by position.
    numbered = df.toDF(*[f"column_{place}" for place in range(len(new_names))])
    return numbered.select(*[F.col(f"column_{place}").alias(new_names[place]) for place in first.values()])


def strip_join_suffixes(df: DataFrame, suffixes: tuple[str, ...] = ("_x", "_y")) -> DataFrame:
    """Remove the join suffixes anywhere in every name (case-sensitive, ``_x`` first); keep the first of equal names."""
    return select_first_of_equal(df, [strip_name(c, suffixes) for c in df.columns])


def drop_duplicate_columns_ci(df: DataFrame) -> DataFrame:
    """Keep the first of column names that are equal ignoring case."""
    return select_first_of_equal(df, list(df.columns), casefold=True)


def project_required(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed names in order, each once; fail when one is missing."""
    wanted = list(dict.fromkeys(names))
    have = set(df.columns)
    missing = [n for n in wanted if n not in have]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    return df.select(*[quoted(n) for n in wanted])


def case_clashes(columns: Iterable[str]) -> dict[str, list[str]]:
    """Groups of names that are equal ignoring case, keyed by the lower-case name."""
    groups: dict[str, list[str]] = {}
    for c in columns:
        groups.setdefault(c.lower(), []).append(c)
    return {k: v for k, v in groups.items() if len(set(v)) > 1}
