"""Jobs whose rows no SQL fixes: approximate figures against exact ones, and laws of the others."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leserkreis.operators.contracts import KEY
from leserkreis.plans import profile_jobs, study_jobs, survey_jobs
from leserkreis.sources.sinks import read_backup, read_current
from leserkreis.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(data_root, request):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_approximate_readers_are_close(spark, data_dir):
    exact = {r.Tageszeitung: r.readers_83 for r in study_jobs.title_reader_counts(spark, data_dir).collect() if r.readers_83}
    got = dict(study_jobs.approx_readers_per_title(spark, data_dir).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[t] - n) <= (0.05 * n if n >= 100 else 0) for t, n in exact.items())


def test_approximate_quartiles_are_close_in_rank(spark, data_dir):
    contracts = profile_jobs._active_tenure(spark, data_dir, profile_jobs.REPORT_DATE).select(*KEY, "tenure_days").collect()
    got = {r.org_name: tuple(r)[1:] for r in profile_jobs.approx_tenure_quantiles(spark, data_dir).collect()}
    assert got.keys() == {r.org_name for r in contracts}
    for org, quartiles in got.items():
        days = [r.tenure_days for r in contracts if r.org_name == org]
        for share, value in zip((0.25, 0.5, 0.75), quartiles):
            below, upto = sum(d < value for d in days), sum(d <= value for d in days)
            slack = 0.01 * len(days) + 1
            assert value in days and below - slack <= share * len(days) <= upto + slack


def test_full_reach_repeats_reach_rows_with_all_answers(spark, data_dir, out_dir):
    full = study_jobs.title_reach_full(spark, data_dir, out_dir)
    weighted = study_jobs.title_reach_weighted(spark, data_dir, out_dir)
    count = lambda rows: Counter({(r[0], r[1]): r[2] for r in rows.groupBy("X_lfd_ID", "Tageszeitung").count().collect()})
    assert count(full) == count(weighted)
    basis = Tables(spark, data_dir).read("study_basis").columns
    assert all(c in full.columns or (c + "_x" in full.columns and c + "_y" in full.columns) for c in basis)


def test_preview_is_a_part_of_the_lookup(spark, data_dir):
    lookup = Counter(map(tuple, Tables(spark, data_dir).read("postcode_regions").collect()))
    got = Counter(map(tuple, profile_jobs.region_lookup_preview(spark, data_dir).collect()))
    assert got <= lookup and got.total() == min(1000, lookup.total())


def test_lookups_fill_columns_and_keep_all_rows(spark, data_dir, out_dir):
    filled = survey_jobs.survey_update_from_lookups(spark, data_dir)
    delta = survey_jobs.survey_delta_refresh(spark, data_dir, out_dir=out_dir)
    assert filled.count() == delta.count() and filled.columns[: len(delta.columns)] == delta.columns
    sites = {r.TITEL_SURVEY: tuple(r)[1:] for r in Tables(spark, data_dir).read("survey_titles").collect()}
    found = filled.select("Titel", "STANDORT", "STANDORT_ORDER", "TITEL_ORDER").distinct().collect()
    assert all(tuple(r)[1:] == sites.get(r.Titel, (None, None, None)) for r in found) and len(found) > 2


def test_raked_weights_meet_household_margins(spark, data_dir):
    raked = study_jobs.rake_study_weights(spark, data_dir)
    house = Tables(spark, data_dir).read("study_basis").select("X_lfd_ID", "X_HHGEW100")
    rows = raked.join(house, "X_lfd_ID")
    for dimension in ("Geschlecht", "Altersklasse"):
        sums = rows.groupBy(dimension).agg(F.sum("raked_weight").alias("w"), F.sum("X_HHGEW100").alias("h")).collect()
        ratio = sum(r.w for r in sums) / sum(r.h for r in sums)
        assert all(r.w == pytest.approx(ratio * r.h, rel=1e-5) for r in sums)


def test_benchmark_table_outlives_later_publications(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    frozen = survey_jobs.survey_benchmark_publish(spark, data_dir, out_dir=out_dir).count()
    survey_jobs.survey_delta_publish(spark, data_dir, out_dir=out_dir)
    assert frozen == read_current(spark, f"{out_dir}/survey_benchmark").count() == read_backup(spark, f"{out_dir}/survey_main").count()
