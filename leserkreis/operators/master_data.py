"""Invitations that survey responses answer, and the lookups of sites, report order and places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVITATION_COLUMNS = ["KAMPAGNE", "KANAL", "ORT_FAV"]


def check_unique(lookup: DataFrame, key: str, name: str) -> None:
    """Fail when a key value occurs twice in a lookup: joining it would repeat rows or leave the choice to chance."""
    repeated = lookup.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key).first()
    if repeated:
        raise ValueError(f"{name}.{key} repeats the value {repeated[0]!r}")


def look_up(rows: DataFrame, lookup: DataFrame, on: tuple[str, str], take: dict[str, str]) -> DataFrame:
    """Add columns of the lookup row whose key equals a column's text exactly; NULL without one.

    `on` is (column of rows, key of the lookup), `take` maps lookup columns to the new columns. Keys have to be unique.
    """
    column, key = on
    values = lookup.select(F.col(key).alias("_key"), *[F.col(old).alias(new) for old, new in take.items()])
    return rows.join(values, F.col(column) == F.col("_key"), "left").drop("_key")


def answered_invitations(invitations: DataFrame, responses: DataFrame, columns: Sequence[str] = INVITATION_COLUMNS) -> DataFrame:
    """response_id and invitation columns of the invitation that each response answers.

    That is the last one sent to it before it was submitted (of several sent at once the one with the greatest id). Responses
    without such an invitation are absent. Repeated deliveries on either side change nothing.
    """
    submitted = responses.groupBy("response_id").agg(F.max("submitted_at").alias("submitted_at"))
    sent = invitations.where(F.col("response_id").isNotNull()).join(submitted, "response_id").where("sent_at <= submitted_at")
    last = F.max(F.struct("sent_at", "invitation_id", *columns)).alias("last")
    return sent.groupBy("response_id").agg(last).select("response_id", *[F.col(f"last.{c}").alias(c) for c in columns])


def attach_master_data(delta: DataFrame, answered: DataFrame, titles: DataFrame, media: DataFrame, places: DataFrame) -> DataFrame:
    """Survey rows with site, report order, campaign, channel, favoured place and its geo point.

    Needs response_id, Titel and Medium. Fails before anything is read from the rows if a lookup repeats a key.
    """
    for lookup, key, name in ((titles, "TITEL_SURVEY", "survey_titles"), (media, "MEDIUM_ID", "survey_media"), (places, "ORT_FAV", "place_points")):
        check_unique(lookup, key, name)
    site = {"STANDORT_KURZ": "STANDORT", "STANDORT_ORDER": "STANDORT_ORDER", "TITEL_ORDER": "TITEL_ORDER"}
    rows = look_up(delta, titles, ("Titel", "TITEL_SURVEY"), site)
    rows = look_up(rows, media, ("Medium", "MEDIUM_ID"), {"MEDIUM_ORDER": "MEDIUM_ORDER"})
    rows = rows.join(answered, "response_id", "left")
    return look_up(rows, places, ("ORT_FAV", "ORT_FAV"), {"Punkt": "GEO_KOORDINATE"})
