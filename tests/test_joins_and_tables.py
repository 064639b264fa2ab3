"""Spread joins equal plain joins; table versions are replaced whole and rolled back on failure."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from leserkreis.operators.joins import spread_join
from leserkreis.plans.quality_jobs import duplicate_person_rows
from leserkreis.sources.sinks import complete_versions, read_backup, read_current, write_replace
from tests.rows import person, person_df


def test_spread_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, "00" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 5}")) for i in range(200)], "id int, key string")
    right = spark.createDataFrame([("00", 1), ("00", 2), ("k1", 3), ("k2", 4), (None, 5)], "key string, v int")
    plain = left.join(right, "key", "left")
    spread = spread_join(left, right.where(F.col("key").isNotNull()), ["key"], "left",
                         left_hot=F.col("key").isNull() | (F.col("key") == "00"), right_hot=F.col("key") == "00",
                         salt_from=["id"], buckets=8)
    assert sorted(plain.select("id", "key", "v").collect()) == sorted(spread.select("id", "key", "v").collect())


def test_replace_keeps_previous_version_until_commit(spark, out_dir):
    path = os.path.join(out_dir, "t")
    write_replace(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(Exception):
        write_replace(spark.createDataFrame([(1,)], "a int").select((F.col("a") / F.lit(0)).cast("int").alias("a")).where(F.assert_true(F.lit(False)).isNull()), path)
    assert [r.a for r in read_current(spark, path).collect()] == [1]
    write_replace(spark.createDataFrame([(2,)], "a int"), path)
    assert [r.a for r in read_current(spark, path).collect()] == [2]


def test_backup_is_the_version_before(spark, out_dir):
    path = os.path.join(out_dir, "main")
    frame = lambda n: spark.createDataFrame([(n,)], "a int")
    write_replace(frame(1), path)
    assert read_backup(spark, path).count() == 0 and read_backup(spark, path).columns == ["a"]
    write_replace(frame(2), path)
    with pytest.raises(Exception):
        write_replace(frame(3).where(F.assert_true(F.lit(False)).isNull()), path)
    assert [[r.a for r in t.collect()] for t in (read_current(spark, path), read_backup(spark, path))] == [[2], [1]]


def test_simultaneous_writers_give_complete_versions(spark, out_dir):
    path = os.path.join(out_dir, "t")
    frames = [spark.range(n * 1000, n * 1000 + 1000).repartition(3) for n in range(6)]
    with ThreadPoolExecutor(6) as pool:
        written = list(pool.map(lambda f: write_replace(f, path), frames))
    assert sorted(written) == complete_versions(spark, path)
    assert {spark.read.parquet(v).distinct().count() for v in written} == {1000} and read_current(spark, path).count() == 1000


def test_repeated_person_rows_are_compared_whole_without_being_shuffled(spark, tmp_path):
    usage = lambda micros: [("pc", dt.datetime(2026, 1, 1, 0, 0, 0, micros, tzinfo=dt.timezone.utc))]
    moved = lambda *names: [("crm", *names)]
    rows = [person(1, usage=usage(1)), person(1, usage=usage(2)), person(1, usage=usage(1)), person(2), person(2, org=None), person(4)]
    rows += [person(3, org=None, refs=moved("a", None)), person(3, org=None, refs=moved(None, "a"))] + [person(4)] * 2
    person_df(spark, rows).write.parquet(str(tmp_path / "person.parquet"))
    got = duplicate_person_rows(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(1, "ruhr_medien", 3, 1), (3, None, 2, 0), (4, "ruhr_medien", 3, 2)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "postal_address" in line]
