"""Reach bounds, titles read together and corrected names against plain versions of their rules."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from leserkreis.operators import name_match, reach_bounds, title_sets
from leserkreis.plans import audience_jobs, quality_jobs


def test_bounds_are_those_of_the_sampling_error(spark):
    rng = random.Random(2)
    people = [(k, rng.choice([1.0, 1.0, 4.0]), 90 if rng.random() < 0.3 else 10, None) for k in range(4000)] + [(9000, None, 90, 90), (9001, -1.0, 90, 90)]
    frame = spark.createDataFrame(people, "id long, w double, a int, b int").repartition(3)
    reads = {"a": F.col("a") >= 83, "b": F.col("b") >= 83}
    got = {r.title: r for r in reach_bounds.reach_bounds(frame, reads, "id", "w").collect()}
    counted = [p for p in people if (p[1] or 0) > 0]
    total = sum(p[1] for p in counted)
    reach = sum(p[1] for p in counted if p[2] >= 83) / total
    error = math.sqrt(sum((p[1] * ((p[2] >= 83) - reach)) ** 2 for p in counted)) / total
    assert got["a"].reach == pytest.approx(reach)
    assert got["a"].reach_high - got["a"].reach_low == pytest.approx(2 * 1.96 * error, rel=0.25)
    assert got["a"].reach_low < reach < got["a"].reach_high
    assert tuple(got["b"])[1:] == (0, 0, 0)
    assert reach_bounds.reach_bounds(frame.limit(0), reads, "id", "w").count() == 0


def test_people_count_once_on_average_in_a_replicate(spark):
    times = reach_bounds.times_counted(F.col("id"), F.lit(5))
    shares = {r.times: r.n / 50_000 for r in spark.range(50_000).groupBy(times.alias("times")).agg(F.count("*").alias("n")).collect()}
    assert all(shares[k] == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.01) for k in range(5))


def test_titles_read_together_are_those_of_all_sets(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        both = rng.random() < 0.3
        rows.append(tuple(90 if (both and k < 3) or rng.random() < 0.2 else rng.choice([None, 5]) for k in range(5)))
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = {tuple(r.titles): r for r in title_sets.sets_read_together(frame, {c: F.col(c) >= 83 for c in "ebcda"}, 0.1).collect()}
    readers = lambda titles: sum(all((r["abcde".index(t)] or 0) >= 83 for t in titles) for r in rows)
    want = {s: readers(s) for n in range(2, 6) for s in itertools.combinations("abcde", n) if readers(s) >= 40}
    assert {s: r.readers for s, r in got.items()} == want and len(want) > 3
    for titles, r in got.items():
        assert r.n_titles == len(titles) and r.share == pytest.approx(r.readers / 400)
        assert r.lift == pytest.approx(r.share / math.prod(readers(t) / 400 for t in titles))
    assert title_sets.sets_read_together(frame.where("a > 1000"), {"a": F.col("a") >= 83}, 0.1).count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeinü") for _ in range(rng.randint(0, 10)))
    known = sorted({word() for _ in range(120)})
    with_errors = lambda name: "".join(rng.choice(["", c + "n", "ü", *[c] * 12]) for c in name)
    names = sorted({word() for _ in range(100)} | {with_errors(rng.choice(known)) for _ in range(200)} | {"x" * 5000})
    got = name_match.nearest_names(*(spark.createDataFrame([(n,) for n in some + [None, some[3]]], "name string") for some in (names, known))).collect()
    want = {}
    for name in names:
        most = 2 if len(name) >= 7 else 1 if len(name) >= 4 else 0
        close = [(d, name[:1] != k[:1], k) for k in known if len(k) >= 3 and (d := plain_distance(name, k)) <= most]
        if close:
            want[name] = (min(close)[2], min(close)[0])
    assert {r.name: (r.known_name, r.errors) for r in got} == want and len(got) == len(want) > 50


def test_jobs_over_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bounds = audience_jobs.title_reach_bounds(spark, folder).collect()
    assert bounds and all(0 <= r.reach_low <= r.reach <= r.reach_high <= 1 for r in bounds)
    assert all(r.readers >= 1 and r.n_titles > 1 for r in audience_jobs.titles_read_together(spark, folder).collect())
    names = quality_jobs.first_name_corrections(spark, folder).collect()
    assert names and all(1 <= r.errors <= 2 and r.customers >= 1 and r.name_norm != r.known_name for r in names)
