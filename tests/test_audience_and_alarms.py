"""Title combinations, donors and score alarms against plain versions of their rules."""

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leserkreis.operators import coverage, fusion
from leserkreis.plans import audience_jobs, study_jobs, survey_jobs
from leserkreis.sources.schemas import SURVEY_SCHEMA
from leserkreis.sources.sinks import read_current
from leserkreis.streaming.score_alarms import survey_score_alarms
from tests.rows import person, person_df

FIELDS = ["title", "gender", "age", "district"]


def test_best_combinations_are_those_of_all_sets(spark):
    rng = random.Random(1)
    rows = [tuple(rng.choice([None, 0, 50, 90]) for _ in range(6)) + (rng.choice([None, 0.0, -1.0, 0.5, 2.25]),) for _ in range(300)]
    frame = spark.createDataFrame(rows, "f int, a int, e int, b int, d int, c int, w double")
    got = coverage.best_combinations(frame, {c: F.col(c) >= 83 for c in "faebdc"}, F.col("w")).collect()
    net = lambda titles: sum(r[6] for r in rows if (r[6] or 0) > 0 and any((r["faebdc".index(t)] or 0) >= 83 for t in titles))
    assert [r.k for r in got] == list(range(1, 7))
    for r in got:
        assert r.titles == sorted(set(r.titles)) and len(r.titles) == r.k and net(r.titles) == pytest.approx(r.net_readers)
        assert r.net_readers == pytest.approx(max(map(net, itertools.combinations("abcdef", r.k))))
        assert r.net_reach == pytest.approx(r.net_readers / sum(max(x[6] or 0, 0) for x in rows))
    nobody = coverage.best_combinations(frame.where("w < 0"), {"a": F.col("a") >= 83}, F.col("w")).collect()
    assert [tuple(r) for r in nobody] == [(1, ["a"], 0.0, None)]


def check_donors(recipients, donors):
    """The law of the assignment: recipients as (fields, level, donor), donors as (fields, id, weight)."""
    cells = defaultdict(Counter)
    for fields, level, donor in recipients:
        agree = lambda n: [d for d in donors if None not in fields[:n] and d[0][:n] == fields[:n]]
        want = next((k + 1 for k in range(4) if agree(4 - k)), 0)
        assert level == want, fields
        cells[level, fields[: 5 - level] if level else ()][donor] += 1
    for (level, used), served in cells.items():
        if level == 0:
            assert set(served) == {None}
            continue
        weights = {d[1]: d[2] for d in donors if d[0][: 5 - level] == used}
        assert set(served) <= set(weights)
        for donor, w in weights.items():
            share = served.total() * w / sum(weights.values())
            assert math.floor(share + 1e-9) - 1e-9 <= served[donor] <= math.ceil(share - 1e-9), (level, used)


def test_donors_serve_in_proportion_to_their_weights(spark):
    rng = random.Random(4)
    draw = lambda: (rng.choice("aaaab"), rng.choice("mf"), rng.choice(["x", "y", "z", None]), rng.choice(["1", "2", "3", None]))
    donors = [(draw(), k, rng.choice([0.5, 1.25, 3.3333, 20.0])) for k in range(40)]
    people = [(k, *draw()) for k in range(3000)] + [(k + 3000, "c", "m", "x", "1") for k in range(5)] + [(9000, None, "m", "x", "1")]
    frame = spark.createDataFrame(people, "id int, title string, gender string, age string, district string")
    given = spark.createDataFrame([(*f, i, w) for f, i, w in donors], "title string, gender string, age string, district string, who long, w double")
    got = fusion.assign_donors(frame, given, FIELDS, "who", "w").collect()
    assert sorted(r.id for r in got) == [p[0] for p in people]
    check_donors([((r.title, r.gender, r.age, r.district), r.match_level, r.donor_id) for r in got], donors)


def test_tables_with_a_row_per_respondent_are_never_sent_whole_to_every_machine(spark, data_root):
    readers = study_jobs.group_readers(spark, os.path.join(data_root, "sf0.01"))
    people = spark.createDataFrame([(k, "a", "m", "x", "1") for k in range(9)], "id int, title string, gender string, age string, district string")
    given = spark.createDataFrame([("a", "m", "x", "1", 1, 2.0)], "title string, gender string, age string, district string, who long, w double")
    for frame, key in ((readers, "X_lfd_ID"), (fusion.assign_donors(people, given, FIELDS, "who", "w"), "_number")):
        plan = frame._jdf.queryExecution().executedPlan().toString().splitlines()
        joins = [line for line in plan if re.search(rf"Join \[[^\]]*{key}#", line)]
        assert joins and all("SortMergeJoin" in line for line in joins), key


def test_customers_get_all_answers_of_their_donor(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.01")
    got = audience_jobs.customer_study_fusion(spark, folder, out_dir=out_dir).collect()
    people = study_jobs.respondent_demographics(spark, folder).select("X_lfd_ID").collect()
    known = {r.X_lfd_ID for r in people}
    fields = audience_jobs.MATCH_FIELDS
    donors = [(tuple(r[f] for f in fields), r.X_lfd_ID, r.X_PGEW100) for r in study_jobs.group_readers(spark, folder).collect() if (r.X_PGEW100 or 0) > 0 and r.X_lfd_ID in known]
    check_donors([(tuple(r[f] for f in fields), r.match_level, r.donor_id) for r in got], donors)
    written = read_current(spark, f"{out_dir}/customer_study_fusion")
    basis = spark.read.parquet(f"{folder}/study_basis.parquet")
    assert written.count() == len(got) and set(basis.columns) - {"X_lfd_ID"} <= set(written.columns)
    wrong = written.alias("w").join(basis.alias("b"), F.col("donor_id") == F.col("X_lfd_ID")).where("not (w.S_Alter <=> b.S_Alter)")
    assert wrong.count() == 0


def plain_alarms(answers):
    """Alarms of one organisation from its (received_at, response_id, nps)."""
    found, votes, on = [], [], False
    score = lambda some: 100 * (sum(v >= 9 for v in some) - sum(v <= 6 for v in some)) / len(some)
    for received, response, nps in sorted(answers):
        votes.append(nps)
        if len(votes) < 100:
            continue
        recent, usual = score(votes[-50:]), score(votes[:-50])
        if not on and recent <= usual - 20:
            found.append([response, received, recent, usual, None])
            on = True
        elif on and recent >= usual:
            found[-1][4] = received
            on = False
    return [tuple(alarm) for alarm in found]


@pytest.fixture(scope="module")
def answers():
    """Made-up responses of two organisations and of unknown senders, with phases of bad scores, and what counts of them."""
    rng = random.Random(6)
    rows, counted = [], defaultdict(list)
    for k in range(1800):
        received = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=k // 2)
        number = rng.choice(["10000001", "10000002", "10000003", "99999999", None, "  "])
        bad = k // 150 % 3 == 2
        nps = rng.choice([0, 3, 5, 9] if bad else [4, 8, 9, 10, 10, None, 11])
        rows.append({"response_id": 5000 - k, "Kundennr": number, "NPS": nps, "submitted_at": received, "received_at": received})
        if nps is not None and nps <= 10:
            for org in {"10000001": ["one"], "10000002": ["two"], "10000003": ["one", "two"]}.get(number, [None]):
                counted[org].append((received, 5000 - k, nps))
    return rows, {(org, *alarm) for org, mine in counted.items() for alarm in plain_alarms(mine)}


@pytest.mark.parametrize("files", [1, 7])
def test_score_alarms_follow_the_plain_rule_whatever_the_batches(spark, tmp_path, out_dir, answers, files):
    rows, want = answers
    number = lambda n: [("erp_msd", "gp_nummer", n)]
    people = [person(1, "one", refs=number("10000001")), person(2, "two", refs=number("10000002")), person(3, "one", refs=number("10000003")), person(3, "two", refs=number("0010000003"))]
    person_df(spark, people + people).write.parquet(str(tmp_path / "person.parquet"))
    size = len(rows) // files + 1
    for k in range(files):
        part = rows[k * size : (k + 1) * size] + rows[max(0, k * size - 30) : k * size]  # some are delivered again
        random.Random(k).shuffle(part)
        frame = spark.createDataFrame([tuple(r.get(f.name) for f in SURVEY_SCHEMA) for r in part], SURVEY_SCHEMA)
        frame.coalesce(1).write.parquet(str(tmp_path / f"survey_responses_{k}.parquet"))
        if k == 2:  # a stop half-way changes nothing
            survey_score_alarms(spark, str(tmp_path), out_dir, files_per_batch=1)
    got = survey_score_alarms(spark, str(tmp_path), out_dir, files_per_batch=1).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {org for org, *_ in want} == {"one", "two", None} and {None} < {alarm[-1] for alarm in want}
