"""Spells, survival and master data on hand-made rows, and what a wrong lookup must not do."""

import datetime as dt
import os

import pytest

from leserkreis.operators import master_data, spells
from leserkreis.operators.contracts import explode_contracts
from leserkreis.plans import survey_jobs
from leserkreis.sources.sinks import complete_versions
from tests.rows import person, person_df, ts

DAY = dt.date


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [
        person(1, subs=[
            (ts(2020, 1, 1), ts(2021, 1, 1), "print", "a", None), (ts(2021, 1, 1), ts(2022, 1, 1), "ep", "a", None),  # one follows the other
            (ts(2020, 3, 1), ts(2020, 4, 1), "pc", "a", None), (ts(2022, 1, 2), ts(9999, 12, 30), "print", "b", None),  # within; a day later
            (ts(2019, 1, 1), None, "print", "a", None), (None, ts(2030, 1, 1), "print", "a", None), (ts(2018, 1, 1), ts(2018, 1, 1, 5), "ep", "a", None),
        ]),
        person(1, org="other_org", subs=[(ts(2024, 1, 1), ts(2025, 1, 1), "Print", "a", None)]),
    ]
    return explode_contracts(person_df(spark, rows + rows))


def test_spells_join_what_touches_and_count_the_gaps(contracts):
    got = {(r.org_name, r.spell): tuple(r)[3:] for r in spells.subscription_spells(contracts).collect()}
    assert got == {
        ("ruhr_medien", 1): (DAY(2020, 1, 1), DAY(2022, 1, 1), None), ("ruhr_medien", 2): (DAY(2022, 1, 2), DAY(9999, 12, 30), 1),
        ("other_org", 1): (DAY(2024, 1, 1), DAY(2025, 1, 1), None),
    }


def test_state_on_a_day_is_that_of_the_running_contracts(spark, contracts):
    days = [DAY(2020, 3, 5), DAY(2021, 5, 1), DAY(2022, 1, 1), DAY(2022, 1, 2), DAY(2017, 1, 1)]
    pairs = spark.createDataFrame([(k, 1, "ruhr_medien", d) for k, d in enumerate(days)] + [(9, 1, "other_org", DAY(2024, 6, 1))],
                                  "response_id long, uid long, org_name string, day date")
    got = {r.response_id: (r.medium_then, r.subscribed_since, r.left_on) for r in spells.state_on_day(pairs, contracts, DAY(2026, 6, 30)).collect()}
    first = (DAY(2020, 1, 1), DAY(2022, 1, 1))
    assert got == {0: ("print", *first), 1: ("ep", *first), 2: ("none", None, None), 3: ("print", DAY(2022, 1, 2), None),
                   4: ("none", None, None), 9: ("other", DAY(2024, 1, 1), DAY(2025, 1, 1))}


def test_survival_counts_running_spells_as_not_ended(spark):
    end = lambda days: DAY(2026, 1, 1) + dt.timedelta(days=days)
    rows = [("x", end(0), end(n)) for n in (10, 10, 20, 30)] + [("x", end(0), DAY(9999, 12, 30)), ("x", DAY(2027, 1, 1), DAY(2028, 1, 1)), ("y", end(0), end(5))]
    frame = spark.createDataFrame(rows, "medium string, start_date date, end_date date")
    got = {(r.medium, r.days): r for r in spells.survival_curves(frame, "medium", end(25)).collect()}
    # The spell of 30 days and the open one still run after 25 days.
    assert {k: (r.at_risk, r.ended) for k, r in got.items()} == {("x", 10): (5, 2), ("x", 20): (3, 1), ("y", 5): (1, 1)}
    assert got["x", 20].survival == pytest.approx(0.6 * 2 / 3) and tuple(got["y", 5])[4:] == (0.0, 0.0, 0.0)
    width = 1.96 * (2 / (5 * 3) + 1 / (3 * 2)) ** 0.5
    assert got["x", 20].low == pytest.approx(max(0, 0.4 * (1 - width))) and got["x", 20].high == pytest.approx(0.4 * (1 + width))


def test_a_response_answers_the_last_invitation_before_it(spark):
    sent = [(1, 7, ts(2026, 1, 1), "A"), (2, 7, ts(2026, 1, 5), "B"), (3, 7, ts(2026, 1, 5), "C"), (4, 7, ts(2026, 2, 1), "D"), (5, 8, ts(2026, 2, 1), "E"), (6, None, ts(2026, 1, 1), "F")]
    invitations = spark.createDataFrame(sent + sent[:3], "invitation_id long, response_id long, sent_at timestamp, KAMPAGNE string")
    responses = spark.createDataFrame([(7, ts(2026, 1, 6)), (8, ts(2026, 1, 6)), (7, ts(2026, 1, 6))], "response_id long, submitted_at timestamp")
    assert [tuple(r) for r in master_data.answered_invitations(invitations, responses, ["KAMPAGNE"]).collect()] == [(7, "C")]


def test_a_lookup_that_repeats_a_key_is_refused(spark):
    places = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "ORT_FAV string, Punkt int")
    with pytest.raises(ValueError, match="place_points.ORT_FAV repeats the value 'a'"):
        master_data.check_unique(places, "ORT_FAV", "place_points")
    master_data.check_unique(places.where("Punkt > 1"), "ORT_FAV", "place_points")


def test_a_repeated_age_leaves_the_survey_table_as_it_was(spark, data_root, out_dir, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for file in os.listdir(source):
        if file != "age_classes.parquet":
            os.symlink(os.path.join(source, file), tmp_path / file)
    ages = spark.read.parquet(os.path.join(source, "age_classes.parquet"))
    survey_jobs.survey_age_class_update(spark, source, out_dir=out_dir)
    before = complete_versions(spark, f"{out_dir}/survey_delta")
    ages.union(ages.limit(1)).write.parquet(str(tmp_path / "age_classes.parquet"))
    with pytest.raises(ValueError, match="repeats"):
        survey_jobs.survey_age_class_update(spark, str(tmp_path), out_dir=out_dir)
    assert complete_versions(spark, f"{out_dir}/survey_delta") == before and len(before) == 1
