"""Edge rows of the profile rules: vanishing keys, ties, unknown media, NULL organisations, fan-out."""

import datetime as dt

from pyspark.sql import functions as F

from leserkreis.functions import codes
from leserkreis.operators.priority import priority_profile
from leserkreis.operators import contracts as C
from leserkreis.operators import profile as P
from tests.rows import address, contract, person, person_df, ts

AS_OF = dt.date(2026, 6, 30)


def test_keys_without_end_date_vanish_and_ties_are_kept(spark):
    rows = [
        person(1, subs=[contract(ts(2020), None, "print")]),  # only NULL ends: no latest contract
        person(2, subs=[contract(ts(2019), ts(2027), "ep"), contract(ts(2018), ts(2027), "pc"), contract(ts(2010), ts(2020), "print")]),
        person(3, subs=[]),  # no contracts at all
    ]
    latest = C.latest_contracts(C.explode_contracts(C.canonical_rows(person_df(spark, rows))))
    got = sorted((r.uid, r.medium) for r in latest.collect())
    assert got == [(2, "ep"), (2, "pc")]
    best = C.best_medium(C.explode_contracts(C.canonical_rows(person_df(spark, rows))), AS_OF).collect()
    assert [(r.uid, r.AboTyp, r.Status) for r in best] == [(2, "2", "aktiv")]


def test_unknown_media_share_code_9_and_have_no_since_medium(spark):
    rows = [person(5, subs=[contract(ts(2015), ts(2030), "app"), contract(ts(2016), ts(2030), "sms"),
                            contract(ts(2001), ts(2005), "Print")])]
    core = P.profile_core(person_df(spark, rows), AS_OF).collect()
    assert sorted(r.Medium for r in core) == ["app", "sms"]
    assert {r.Kundin_Seit_Medium for r in core} == {None}
    assert {r.Kundin_Seit_Erstabo for r in core} == {dt.datetime(2001, 1, 1)}


def test_null_and_excluded_organisations_and_strays_are_dropped(spark):
    rows = [
        person(7, org=None, subs=[contract(ts(2020), ts(2030), "print")]),
        person(8, org="service_desk", subs=[contract(ts(2020), ts(2030), "print")]),
        person(9, master=10, subs=[contract(ts(2020), ts(2030), "print")]),
        person(11, subs=[contract(ts(2020), ts(2030), "print")]),
    ]
    got = [r.uid for r in C.canonical_rows(person_df(spark, rows)).collect()]
    assert got == [11]


def test_title_and_role_are_independent_maxima(spark):
    rows = [person(12, subs=[contract(ts(2020), ts(2030), "print", "aa", "zz"), contract(ts(2021), ts(2030), "print", "bb", "aa")])]
    core = P.profile_core(person_df(spark, rows), AS_OF).collect()
    assert [(r.Titel, r.Role) for r in core] == [("bb", "zz")]


def test_name_lookup_fans_out_and_region_repeats(spark):
    rows = [person(13, subs=[contract(ts(2020), ts(2030), "print", "hnb")], addr=address(first="  ANNA\t", postcode="10115"))]
    years = spark.createDataFrame([("anna", 1990), ("Anna ", 1960), ("Berta", 1950)], "Vorname string, Geburtsjahr int")
    genders = spark.createDataFrame([("anna", "weiblich"), ("ANNA", "unisex")], "Vorname string, Geschlecht string")
    regions = spark.createDataFrame([("10115", "11000000", "11000", "110"), ("10115", "12000000", "12000", "120")],
                                    "PLZ string, KGS string, KGS5 string, KGS3 string")
    titles = spark.createDataFrame([("hnb", "Niedersachsen", "NORDSTERN_Medien_NS")], "Titel string, NameTageszeitung string, NameTageszeitungStudie string")
    out = P.full_profile(person_df(spark, rows), titles, years, genders, regions, AS_OF).collect()
    got = sorted((r.Alter, r.Altersklasse_Studie, r.KGS3, r.Gender) for r in out)
    assert got == [(36, "30-40", "110", "weiblich"), (36, "30-40", "120", "weiblich"),
                   (66, "60-70", "110", "weiblich"), (66, "60-70", "120", "weiblich")]


def test_age_classes_differ_for_negative_ages(spark):
    df = spark.createDataFrame([(-1,), (0,), (29,), (30,), (79,), (80,), (None,)], "a int")
    got = df.select(codes.profile_age_class(F.col("a")).alias("p"), codes.study_age_class(F.col("a")).alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [
        ("Unter 30", None), ("Unter 30", "Unter 30"), ("Unter 30", "Unter 30"), ("30-40", "30-40"),
        ("70-80", "70-80"), ("Über 80", "Über 80"), (None, None),
    ]


def test_status_uses_utc_date_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert df.select(codes.active_status(F.col("t"), AS_OF).alias("s")).first().s == "inaktiv"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customer_numbers_compare_on_last_ten_characters(spark):
    df = spark.createDataFrame([("12345678",), ("0012345678",), ("1234 5678",), ("",), (None,), ("12345678901",)], "k string")
    got = [r.g for r in df.select(codes.survey_gp_number(F.col("k")).alias("g")).collect()]
    assert got == ["0012345678", "0012345678", "0012345678", "", None, "2345678901"]


def test_priority_profile_chooses_once_per_master(spark):
    email, phone = ("crm", "email", "a@example.org"), ("crm", "phone", "1")
    rows = [
        person(1, subs=[contract(ts(2020), ts(2021), "print"), contract(ts(2019), ts(2021), "sms")], refs=[phone, email]),
        person(2, master=1, subs=[contract(ts(2018), ts(2021), "pc")], refs=[email], addr=address(first="Ben", salutation="Herr")),
        person(2, master=1, addr=address(first="Ben", salutation="Herr")),
        person(3, subs=[contract(ts(2020), ts(2021), "pc"), contract(ts(2020), ts(2022), "ep")], refs=[phone]),
        person(4, org=None, subs=[contract(ts(2020), ts(2021), "print")], refs=[email]),
        person(5, subs=[], refs=[email]),
    ]
    got = priority_profile(person_df(spark, rows)).collect()
    # An unknown medium comes before print, an e-mail address before others; copies of a person count once.
    assert sorted((r.master_uid, r.First_Name, r.Sub_Medium, r.Reference_Type) for r in got) == [
        (1, "Anna", "sms", "email"), (1, "Ben", "sms", "email"), (3, "Anna", "ep", "phone"),
    ]
