"""Edge rows of the study rules: weights, suffix stripping, modes and their equivalences."""

import pytest
from pyspark.sql import functions as F

from leserkreis.functions.codes import nps_class_counts
from leserkreis.functions.names import drop_duplicate_columns_ci, project_required, strip_join_suffixes
from leserkreis.operators import modes as M
from leserkreis.operators import study as ST


def test_replication_counts_truncated_weights(spark):
    df = spark.createDataFrame([(1, 2.9), (2, 0.5), (3, 0.0), (4, None), (5, -1.0), (6, 1.0)], "id int, w double")
    rows = ST.replicate_by_weight(df.withColumn("_n", ST.weight_copies(F.col("w"))), "_n")
    assert sorted(r.id for r in rows.collect()) == [1, 1, 6]


def test_suffixes_are_removed_anywhere_and_first_name_wins(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "X_PGEW100_x int, X_PGEW100_y int, c_yes int, M_box_xl int")
    assert strip_join_suffixes(df).columns == ["X_PGEW100", "ces", "M_boxl"]
    assert strip_join_suffixes(df).first()[0] == 1


def test_case_duplicates_keep_the_first_and_missing_columns_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Col", "b")
    assert drop_duplicate_columns_ci(df.select("Col", "b", F.col("Col").alias("x"))).columns == ["Col", "b", "x"]
    with pytest.raises(ValueError):
        project_required(df, ["Col", "missing"])


def test_modes_prefer_frequency_then_smallest_and_ignore_nulls(spark):
    df = spark.createDataFrame(
        [("g", 2, "b", None), ("g", 1, "a", None), ("g", 2, "a", None), ("g", 1, "b", None), ("h", None, None, None)],
        "k string, n int, s string, z double",
    )
    got = {r.k: (r.n, r.s, r.z) for r in M.weighted_modes(df, ["k"], ["n", "s", "z"]).collect()}
    assert got == {"g": (1, "a", None), "h": (None, None, None)}


def test_weighted_modes_equal_modes_of_repeated_rows(spark):
    rows = [(f"g{i % 3}", (i * 7) % 5, str((i * 3) % 4), float(i % 4)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, a int, b string, w double").withColumn("_n", ST.weight_copies(F.col("w")))
    weighted = M.weighted_modes(df, ["k"], ["a", "b"], weight="_n")
    repeated = M.weighted_modes(ST.replicate_by_weight(df, "_n"), ["k"], ["a", "b"])
    assert sorted(weighted.collect()) == sorted(repeated.collect())
    plain = df.groupBy("k").agg(F.mode("a", True).alias("a"), F.mode("b", True).alias("b"))
    assert sorted(M.weighted_modes(df, ["k"], ["a", "b"]).collect()) == sorted(plain.collect())


def test_adaptive_threshold_falls_back_only_for_small_titles(spark):
    # Made-up study rows: title a has 120 readers at 83, title b has 2, title c none.
    rows = []
    for i in range(150):
        a = 90 if i < 120 else 50
        b = 90 if i < 2 else (50 if i < 10 else 0)
        c = 60
        rows.append((i, 1.0, 0, a, b, c))
    pr = spark.createDataFrame(rows, "X_lfd_ID long, X_PGEW100 double, U_GG_FastCoverage int, "
                               "pWTK_NORDSTERN_Medien_a int, pWTK_NORDSTERN_Medien_b_GA int, pWTK_NORDSTERN_Medien_c int")
    basis = spark.createDataFrame([(1, 1.0, 3101, 1, 40, 5)], "X_lfd_ID long, X_HHGEW100 double, S_GKZ_5 int, S_Geschlecht int, S_Alter int, C_Ortsgr_BIK int")
    reach = ST.title_reach(pr, basis)
    counts = {r.Tageszeitung: r["count"] for r in reach.groupBy("Tageszeitung").count().collect()}
    assert counts == {"NORDSTERN_Medien_a": 120, "NORDSTERN_Medien_b": 10}
    one = reach.where("X_lfd_ID = 1").first()
    assert (one.KGS_5, one.KGS_3, one.Altersklasse, one.Geschlecht) == ("03101", "031", "40-50", "männlich")


def test_columns_that_differ_in_case_keep_the_first(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int").toDF("Col", "x", "col", "X")
    got = drop_duplicate_columns_ci(df)
    assert got.columns == ["Col", "x"] and tuple(got.first()) == (1, 2)


def test_scores_outside_the_scale_are_neither_promoter_nor_detractor(spark):
    df = spark.createDataFrame([(n,) for n in (-1, 0, 6, 7, 9, 10, 11, 99)], "nps int")
    got = df.select(*nps_class_counts(df.nps)).collect()
    assert [tuple(r) for r in got] == [(0, 0), (0, 1), (0, 1), (0, 0), (1, 0), (1, 0), (0, 0), (0, 0)]
