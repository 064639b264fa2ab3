"""Find the known name behind one with typing errors.

Of two names that n errors separate (letters replaced, added or left out), each has at most n letters that the other one lacks.
Without these letters both are the same. So names meet by their forms that lack up to two letters, and no name is compared
with all others; the edit distance of those that meet decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters from which a name may have one and two errors. Longer texts than `MOST_LETTERS` are no names.
ONE_ERROR, TWO_ERRORS, MOST_LETTERS = 4, 7, 30


def shortened(text: Column) -> Column:
    """All forms of a text that lack one letter."""
    return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda k: F.concat(F.substr(text, F.lit(1), k - 1), F.substr(text, k + 1)))


def _with_forms(names: DataFrame, column: str) -> DataFrame:
    """Distinct names with a row for each form that they may meet others by."""
    name, letters = F.col(column), F.char_length(column)
    once = shortened(name)
    twice = F.when(letters >= TWO_ERRORS - 2, F.flatten(F.transform(once, shortened))).otherwise(F.array().cast("array<string>"))
    usable = names.select(column).where(letters.between(ONE_ERROR - 1, MOST_LETTERS)).distinct()
    return usable.select(column, F.explode(F.array_distinct(F.concat(F.array(name), once, twice))).alias("_form"))


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known_name, errors) of the `names` that are close enough to one in `known`.

    Both have a column `name`. A name of four letters may have one error, one of seven letters two. The known name with the fewest
    errors is taken, then one with the same first letter, then the first in the alphabet.
    """
    met = _with_forms(names, "name").join(_with_forms(known.withColumnRenamed("name", "known_name"), "known_name"), "_form")
    pairs = met.select("name", "known_name").distinct().withColumn("errors", F.levenshtein("name", "known_name"))
    letters = F.char_length("name")
    close = pairs.where(F.col("errors") <= F.when(letters >= TWO_ERRORS, 2).when(letters >= ONE_ERROR, 1).otherwise(0))
    other_start = F.left("name", F.lit(1)) != F.left("known_name", F.lit(1))
    best = close.groupBy("name").agg(F.min(F.struct("errors", other_start.alias("other"), "known_name")).alias("best"))
    return best.select("name", "best.known_name", "best.errors")
