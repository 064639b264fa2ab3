"""Column rules shared by the jobs: medium ranks, dates, classes, labels and number formats.

Every function takes and returns ``Column`` expressions built from Spark built-ins, so the rules run
inside whole-stage code generation and are pushed around by the optimizer like any other expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank code of each subscription medium: print ranks before e-paper, e-paper before paid content.
MEDIUM_CODES = (("print", "1"), ("ep", "2"), ("pc", "3"))
# Code of every other medium, NULL and other spellings included.
OTHER_MEDIUM_CODE = "9"

# Age classes of the media study, youngest first, and the lower age bound of every class after the first.
AGE_CLASS_LABELS = ("Unter 30", "30-40", "40-50", "50-60", "60-70", "70-80", "Über 80")
AGE_CLASS_BOUNDS = (30, 40, 50, 60, 70, 80)

# Gender labels: study answer codes 1 and 2, everything else unknown.
GENDER_BY_CODE = ((1, "männlich"), (2, "weiblich"))
GENDER_UNKNOWN = "unbekannt"
# Salutation that marks a man; every other kept salutation is read as a woman.
MALE_SALUTATION = "Herr"
GENDER_LABELS = ("männlich", "weiblich")

STATUS_ACTIVE = "aktiv"
STATUS_INACTIVE = "inaktiv"

# Customer numbers are compared on their last ten characters after prefixing two zeros.
NUMBER_PAD = "00"
NUMBER_WIDTH = 10


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def medium_code(medium: Column) -> Column:
    """'1' print, '2' ep, '3' pc, '9' anything else (NULL and other spellings included)."""
    expr = None
    for name, code in MEDIUM_CODES:
        expr = F.when(medium == name, code) if expr is None else expr.when(medium == name, code)
    return expr.otherwise(OTHER_MEDIUM_CODE)


def medium_name(code: Column) -> Column:
    """Medium name of a rank code; NULL for '9' and unknown codes."""
    expr = None
    for name, value in MEDIUM_CODES:
        expr = F.when(code == value, name) if expr is None else expr.when(code == value, name)
    return expr


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def active_status(end: Column, as_of: dt.date | str) -> Column:
    """'aktiv' when the UTC date of ``end`` lies strictly after ``as_of``, else 'inaktiv'."""
    return F.when(utc_date(end) > _date(as_of), STATUS_ACTIVE).otherwise(STATUS_INACTIVE)


def after_date(ts: Column, as_of: dt.date | str) -> Column:
    """True when the UTC date of ``ts`` lies after ``as_of``."""
    return utc_date(ts) > _date(as_of)


def profile_age_class(age: Column) -> Column:
    """Age class of an inferred customer age; ages below 30, negative ones included, are 'Unter 30'."""
    expr = F.when(age < AGE_CLASS_BOUNDS[0], AGE_CLASS_LABELS[0])
    for bound, label in zip(AGE_CLASS_BOUNDS[1:], AGE_CLASS_LABELS[1:-1]):
        expr = expr.when(age < bound, label)
    return expr.when(age >= AGE_CLASS_BOUNDS[-1], AGE_CLASS_LABELS[-1])


def study_age_class(age: Column) -> Column:
    """Age class of a study respondent: classes start at 0, so negative ages give NULL."""
    return F.when(age >= 0, profile_age_class(age))


def gender_from_code(code: Column) -> Column:
    """Study gender code to label; any other code or NULL is 'unbekannt'."""
    expr = None
    for value, label in GENDER_BY_CODE:
        expr = F.when(code == value, label) if expr is None else expr.when(code == value, label)
    return expr.otherwise(GENDER_UNKNOWN)


def gender_from_salutation(salutation: Column) -> Column:
    """'männlich' for the salutation Herr, 'weiblich' otherwise."""
    return F.when(salutation == MALE_SALUTATION, "männlich").otherwise("weiblich")


def normalise_name(name: Column) -> Column:
    """First name for lookups: white space trimmed at both ends, lower case, no other folding."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def number_key(number: Column) -> Column:
    """Comparable customer number: last ten characters of '00' + number (NULL stays NULL)."""
    return F.right(F.concat(F.lit(NUMBER_PAD), number), F.lit(NUMBER_WIDTH))


def typed_number_key(typed: Column) -> Column:
    """Comparable key of a customer number as typed in a survey: blanks removed, then ``number_key``."""
    return number_key(F.regexp_replace(typed, " ", ""))


def survey_gp_number(typed: Column) -> Column:
    """Customer number written to the survey tables: '' stays '', otherwise ``typed_number_key``."""
    return F.when(typed == "", F.lit("")).otherwise(typed_number_key(typed))


def region_key5(municipality: Column) -> Column:
    """Five-character municipality key from a number that lost its leading zero (4 digits get one)."""
    text = municipality.cast("string")
    return F.when(F.length(text) == 4, F.concat(F.lit("0"), text)).otherwise(text)


def strip_literals(text: Column, literals: tuple[str, ...] | list[str]) -> Column:
    """Remove each literal everywhere in ``text``, one literal after the other, in the given order."""
    out = text
    for literal in literals:
        out = F.replace(out, F.lit(literal), F.lit(""))
    return out


def nps_class_counts(nps: Column) -> tuple[Column, Column]:
    """(promoter, detractor) indicator columns of a 0-10 recommendation score."""
    return (
        F.when(nps.between(9, 10), 1).otherwise(0),
        F.when(nps.between(0, 6), 1).otherwise(0),
    )


def nps_score(promoters: Column, detractors: Column, responses: Column) -> Column:
    """Net promoter score in points: 100 * (promoters - detractors) / responses."""
    return F.lit(100.0) * (promoters - detractors) / responses
