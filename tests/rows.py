"""Builders of small hand-made input rows for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from leserkreis.sources.schemas import PERSON_SCHEMA

UTC = dt.timezone.utc


def ts(y, m=1, d=1, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def contract(start, end, medium, title="bz", role="zahler"):
    return (start, end, medium, title, role)


def address(first="Anna", salutation="Frau", postcode="10115", unit="RU1", company=None):
    return (
        (unit, "Weg", "1", postcode, "Stadt", "DE"),
        (first, "Muster", salutation, company),
    )


def person(uid, org="ruhr_medien", subs=(), master=None, refs=(), usage=(), addr=None):
    return (uid, uid if master is None else master, org, list(subs), list(refs), list(usage), addr or address())


def person_df(spark, rows):
    return spark.createDataFrame(rows, PERSON_SCHEMA)
