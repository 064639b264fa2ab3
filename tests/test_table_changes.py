"""Changes between table versions: hand-made rows, and the survey table against a count of its rows in plain Python."""

import os
from collections import Counter, defaultdict

from leserkreis.operators import profile as P
from leserkreis.operators.changes import table_changes
from leserkreis.operators.survey import survey_delta
from leserkreis.plans import survey_jobs
from leserkreis.plans.common import REPORT_DATE
from leserkreis.sources.tables import Tables


def test_changes_count_repeated_rows_and_nulls(spark):
    schema = "id long, name string, size int"
    before = [(1, "a", 1), (2, "b", 2), (2, "b", 2), (3, "c", 3), (4, None, 4), (5, "e", 5), (None, "n", 0), (7, "x", 1), (7, "y", 2)]
    after = [(1, "a", 1), (2, "b", 2), (4, "d", 4), (5, "e", 6), (5, "e", 5), (6, "f", 6), (None, "n", None), (7, "y", 1), (7, "x", 2)]
    frames = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema).select("size", "name", "id")
    got = {r[0]: tuple(r[1:]) for r in table_changes(*frames, ["id"]).collect()}
    assert got == {
        2: (0, 1, 0, None), 3: (0, 1, 0, None), 4: (0, 0, 1, "name"), 5: (1, 0, 0, None), 6: (1, 0, 0, None),
        None: (0, 0, 1, "size"), 7: (0, 0, 2, ""),  # the values of 7 are the same, in other rows
    }
    assert table_changes(frames[0], frames[0], ["id"]).count() == 0


def test_survey_changes_equal_a_plain_count(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    t = Tables(spark, data_dir)
    person, rows = t.person(), []
    received = {r.response_id: str(r.received_at) for r in t.survey().select("response_id", "received_at").collect()}
    for day in (survey_jobs.LAST_REPORT_DATE, REPORT_DATE):
        delta = survey_delta(t.survey(), person, P.profile_with_usage(person, day), t.read("age_classes"), keep_response_id=True)
        rows.append(Counter(tuple(r) for r in delta.collect()))
    names = delta.columns
    old = Counter({r: n for r, n in rows[0].items() if received[r[0]] < "2026-04-01"})
    place = [names.index(c) for c in ("response_id", "UID", "Org_Name")]
    went, came = defaultdict(list), defaultdict(list)
    for side, left in ((went, old - rows[1]), (came, rows[1] - old)):
        for row in left.elements():
            side[tuple(row[k] for k in place)].append(row)
    want = {}
    for key in went.keys() | came.keys():
        a, b = went[key], came[key]
        differ = ",".join(c for k, c in enumerate(names) if Counter(r[k] for r in a) != Counter(r[k] for r in b))
        want[key] = (max(len(b) - len(a), 0), max(len(a) - len(b), 0), min(len(a), len(b)), differ if len(a) == len(b) else None)
    got = {tuple(r[:3]): tuple(r[3:]) for r in survey_jobs.survey_table_changes(spark, data_dir).collect()}
    assert got == want
    assert sum(n[0] for n in want.values()) > 100 and sum(n[2] for n in want.values()) > 0
