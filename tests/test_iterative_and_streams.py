"""Master chains on a hand-made link graph, the key-driver fit against numpy, raking margins, and
restart behaviour of the survey streams."""

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leserkreis.operators.chains import resolve_chains
from leserkreis.operators.raking import rake
from leserkreis.plans import survey_jobs
from leserkreis.streaming import survey_stream
from tests.rows import person, person_df


def test_chains_resolve_break_and_cycle(spark):
    rows = [
        person(1), person(2, master=1), person(3, master=2),  # 3 -> 2 -> 1 (master)
        person(4, master=99),  # master record missing
        person(5, master=6), person(6, master=5),  # circle
        person(7, master=1), person(7, master=2),  # two masters
        person(8, master=7),  # points to an ambiguous record
        person(10), person(10, master=11), person(9, master=10),  # ambiguous, and one of its own masters
    ]
    got = {r.uid: (r.root_uid, r.hops, r.status) for r in resolve_chains(spark, person_df(spark, rows)).collect()}
    assert got == {
        1: (1, 0, "resolved"), 2: (1, 1, "resolved"), 3: (1, 2, "resolved"),
        4: (None, 1, "broken"), 5: (None, 2, "cycle"), 6: (None, 2, "cycle"),
        7: (None, None, "ambiguous"), 8: (None, 1, "broken"),
        9: (None, 1, "broken"), 10: (None, None, "ambiguous"),
    }


def test_long_chains_and_tails_of_cycles(spark):
    rows = [person(1)] + [person(n, master=n - 1) for n in range(2, 60)]
    rows += [person(100, master=102), person(101, master=100), person(102, master=101), person(103, master=102), person(104, master=103)]
    got = {r.uid: (r.root_uid, r.hops, r.status) for r in resolve_chains(spark, person_df(spark, rows)).collect()}
    assert all(got[n] == (1, n - 1, "resolved") for n in range(1, 60))
    assert [got[n] for n in range(100, 105)] == [(None, h, "cycle") for h in (3, 3, 3, 4, 5)]


def test_links_at_random_equal_a_plain_walk(spark):
    draw = np.random.default_rng(8)
    links = {n: int(m) for n, m in enumerate(draw.integers(0, 330, 300))}  # from 300 on, records are missing
    links |= {n: 1000 + (n + 1 - 1000) % 200 for n in range(1000, 1200)} | {5000: 1100, 5001: 5000}  # one long cycle with a tail
    want = {}
    for start in links:
        seen, at = [start], start
        while links.get(at, at) not in seen:
            at = links[at]
            seen.append(at)
        if at not in links:
            want[start] = (None, len(seen) - 1, "broken")
        elif links[at] == at:
            want[start] = (at, len(seen) - 1, "resolved")
        else:
            want[start] = (None, len(seen), "cycle")
    people = person_df(spark, [person(n, master=m) for n, m in links.items()])
    assert {r.uid: (r.root_uid, r.hops, r.status) for r in resolve_chains(spark, people).collect()} == want


def test_key_drivers_match_numpy_least_squares(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    fit = {r.term: r.coefficient for r in survey_jobs.nps_key_drivers(spark, data_dir).collect()}
    pdf = spark.read.parquet(os.path.join(data_dir, "survey_responses.parquet")).dropDuplicates(["response_id"]).toPandas()
    cols = list(survey_jobs.DRIVER_COLUMNS)
    pdf = pdf.dropna(subset=["NPS"] + cols)
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float) for c in cols])
    beta, *_ = np.linalg.lstsq(x, pdf["NPS"].astype(float), rcond=None)
    assert fit["intercept"] == pytest.approx(beta[0], abs=1e-6)
    for c, b in zip(cols, beta[1:]):
        assert fit[c] == pytest.approx(b, abs=1e-6)


def test_raking_meets_targets(spark):
    df = spark.createDataFrame([(i, 1.0 + i % 3, "m" if i % 2 else "w", "a" if i % 5 else "b") for i in range(40)],
                               "id int, w double, g string, a string")
    targets = spark.createDataFrame([("g", "m", 30.0), ("g", "w", 50.0), ("a", "a", 60.0), ("a", "b", 20.0)],
                                    "dimension string, category string, target double")
    out = rake(spark, df, "w", ["g", "a"], targets, tolerance=1e-9)
    for dim in ("g", "a"):
        margins = {r[dim]: r.s for r in out.groupBy(dim).agg(F.sum("raked_weight").alias("s")).collect()}
        want = {r.category: r.target for r in targets.where(F.col("dimension") == dim).collect()}
        assert margins == pytest.approx(want, rel=1e-6)


def test_feed_ingest_survives_restart_and_counts_each_response_once(spark, data_root, out_dir):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "survey_responses.parquet"))
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    # Feed files arrive one by one; the third re-delivers the first.
    pq.write_table(first.toArrow(), os.path.join(feed, "survey_responses_1.parquet"))
    out1 = survey_stream.survey_feed_ingest(spark, feed, out_dir).count()
    pq.write_table(second.toArrow(), os.path.join(feed, "survey_responses_2.parquet"))
    shutil.copyfile(os.path.join(feed, "survey_responses_1.parquet"), os.path.join(feed, "survey_responses_3.parquet"))
    final = survey_stream.survey_feed_ingest(spark, feed, out_dir)
    again = survey_stream.survey_feed_ingest(spark, feed, out_dir)
    invalid = survey_jobs.invalid_answers(source).where("problem != 'late'").select("response_id").distinct()
    expected = source.dropDuplicates(["response_id"]).join(invalid, "response_id", "left_anti")
    assert out1 <= final.count()
    assert sorted(r.response_id for r in final.collect()) == sorted(r.response_id for r in expected.collect())
    assert again.count() == final.count()


def test_feed_may_be_a_folder_and_resumes_in_a_new_session(spark, data_root, out_dir):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "survey_responses.parquet"))
    source.limit(40).repartition(3).write.parquet(os.path.join(feed, "survey_responses.parquet"))
    survey_stream.survey_feed_ingest(spark, feed, out_dir)
    source.write.mode("append").parquet(os.path.join(feed, "survey_responses.parquet"))
    other = spark.newSession()
    final = survey_stream.survey_feed_ingest(other, feed, out_dir)
    invalid = survey_jobs.invalid_answers(source).where("problem != 'late'").select("response_id").distinct()
    expected = source.dropDuplicates(["response_id"]).join(invalid, "response_id", "left_anti")
    assert sorted(r.response_id for r in final.collect()) == sorted(r.response_id for r in expected.collect())


def test_feed_file_without_a_declared_column_fails(spark, data_root, out_dir):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "survey_responses.parquet"))
    pq.write_table(source.toArrow(), os.path.join(feed, "survey_responses_1.parquet"))
    pq.write_table(source.drop("NPS").toArrow(), os.path.join(feed, "survey_responses_2.parquet"))
    with pytest.raises(ValueError, match="missing column NPS"):
        survey_stream.survey_feed_ingest(spark, feed, out_dir)


def test_delta_stream_equals_the_refresh(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    got = survey_stream.survey_delta_stream(spark, data_dir, out_dir=out_dir)
    assert got.count() == survey_stream.survey_delta_stream(spark, data_dir, out_dir=out_dir).count()
    want = survey_jobs._delta(spark, data_dir, survey_jobs.REPORT_DATE, keep_response_id=True).select(*got.columns).distinct()
    assert got.distinct().exceptAll(want).isEmpty() and want.exceptAll(got.distinct()).isEmpty()


def test_daily_nps_stream_counts_late_responses_apart(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    out = {r.submit_date: r for r in survey_stream.survey_daily_nps_stream(spark, data_dir, out_dir).collect()}
    rows = spark.read.parquet(os.path.join(data_dir, "survey_responses.parquet")).dropDuplicates(["response_id"]).where("NPS IS NOT NULL").collect()
    import datetime as dt
    expect = {}
    for r in rows:
        day = r.submitted_at.astimezone(dt.timezone.utc).date()
        limit = dt.datetime.combine(day + dt.timedelta(days=8), dt.time(), dt.timezone.utc)
        e = expect.setdefault(day, [0, 0, 0, 0])
        if r.received_at.astimezone(dt.timezone.utc) < limit:
            e[0] += 1
            e[1] += r.NPS >= 9
            e[2] += r.NPS <= 6
        else:
            e[3] += 1
    assert {d: [v.responses, v.promoters, v.detractors, v.late_dropped] for d, v in out.items()} == expect
