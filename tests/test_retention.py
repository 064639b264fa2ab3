"""Duplicate customers, lapse risk and study import on small rows made up for the tests."""

import datetime as dt

from leserkreis.operators.contracts import explode_contracts
from leserkreis.operators.identity import duplicate_customers
from leserkreis.operators.retention import lapse_risk, yearly_flow
from leserkreis.plans.study_jobs import import_study_export
from tests.rows import address, contract, person, person_df, ts


def someone(uid, first, mail=None, street="Weg", **more):
    (unit, _, *rest), recipient = address(first)
    refs = [("crm", "phone", "1"), ("crm", "email", mail)] if mail is not None else []
    return person(uid, refs=refs, addr=((unit, street, *rest), recipient), **more)


def test_customers_with_the_same_name_and_mail_or_address_are_grouped(spark):
    rows = [
        someone(9, "Zoé", "z@example.org", street="A"), someone(4, " ZOÉ ", " Z@Example.org", street="B"),
        someone(7, "zoé", "other@example.org", street="b"), someone(7, "zoé", "other@example.org", street="b"),
        someone(1, "Ana", "z@example.org", street="A"), someone(2, "Ben", " ", street=" "), someone(3, "Ben", "", street=None),
        someone(5, "Zoé", "z@example.org", street="A", master=6), someone(8, None, "n@example.org"), someone(10, None, "n@example.org"),
    ]
    got = {tuple(r) for r in duplicate_customers(spark, person_df(spark, rows)).collect()}
    assert got == {(4, 4, 3), (7, 4, 3), (9, 4, 3)}
    assert duplicate_customers(spark, person_df(spark, rows[4:7])).count() == 0


def flow(spark, *subs):
    contracts = explode_contracts(person_df(spark, [person(k, subs=s) for k, s in enumerate(subs)]))
    return {tuple(r)[1:] for r in yearly_flow(contracts, 2025).collect()}


def test_flow_compares_the_first_of_january_of_two_years(spark):
    assert flow(spark, [contract(ts(2020, 1, 1), ts(2021, 1, 1), "ep")]) == {(2019, "none", "ep", 1), (2020, "ep", "none", 1)}
    assert flow(spark, [contract(ts(2020, 1, 2), ts(2021, 1, 1), "ep"), contract(None, ts(2030), "ep"), contract(ts(2030), ts(2040), "pc")]) == set()
    both = [contract(ts(2023, 5), ts(2024, 6), "app"), contract(ts(2024, 2), ts(9999), "print")]
    assert flow(spark, both) == {(2023, "none", "other", 1), (2024, "other", "print", 1), (2025, "print", "print", 1)}


def test_flow_of_long_contracts_needs_a_row_per_customer_and_not_per_year(spark):
    long = [contract(ts(1850, 3), ts(1981), "print"), contract(ts(1979, 1, 1), ts(2020, 1, 2), "pc")]
    want = {(y, "print", "print", 1) for y in range(1851, 1980)} | {(y, "pc", "pc", 1) for y in range(1981, 2020)}
    assert flow(spark, long) == want | {(1850, "none", "print", 1), (1980, "print", "pc", 1), (2020, "pc", "none", 1)}
    apart = [contract(ts(1979), ts(1980), "ep"), contract(ts(2020), ts(2021), "ep")]
    assert flow(spark, apart) == {(1978, "none", "ep", 1), (1979, "ep", "none", 1), (2019, "none", "ep", 1), (2020, "ep", "none", 1)}
    contracts = explode_contracts(person_df(spark, [person(1, subs=long)]))
    plan = yearly_flow(contracts, 2025)._jdf.queryExecution().executedPlan().toString()
    by_customer = [line for line in plan.splitlines() if "Exchange hashpartitioning(uid#" in line]
    assert len(by_customer) == 1 and "year#" not in by_customer[0] and "SortAggregate" not in plan


def test_lapse_risk_ignores_what_happens_later(spark):
    day = dt.date(2026, 6, 30)
    old, new = contract(ts(2010), ts(9999), "print"), lambda end: contract(ts(2024), end, "pc")
    rows = [person(k, subs=[old]) for k in range(100)] + [person(k, subs=[new(ts(2026))]) for k in range(100, 200)]
    now = [person(500, subs=[old]), person(501, subs=[new(ts(2027))]), person(502, subs=[new(ts(2099))]), person(503, subs=[old, new(ts(2099))])]
    shift = lambda subs: [(ts(2025), *s[1:]) if s[2] == "pc" else s for s in subs]
    now = [person(p[0], subs=shift(p[3])) for p in now]
    later = [person(501, subs=[contract(ts(2026, 8), ts(2099), "print")])]
    risk = lambda extra: {r.uid: r.risk for r in lapse_risk(explode_contracts(person_df(spark, rows + now + extra)), day)[0].collect()}
    got = risk([])
    assert 0 <= got[503] < got[500] < got[501] == got[502] <= 1 and got[500] < 0.2 and got.keys() == {*range(100), 500, 501, 502, 503}
    assert risk(later) == got
    assert lapse_risk(explode_contracts(person_df(spark, [])), day)[0].count() == 0


def test_study_export_becomes_a_table(spark, out_dir):
    with open(f"{out_dir}/export.csv", "w", encoding="utf-8") as out:
        out.write("X_lfd_ID;pWTK_Blatt;Ort\n1;83;Köln\n2;;\n")
    got = import_study_export(spark, f"{out_dir}/export.csv", "study", out_dir)
    assert got.columns == ["X_lfd_ID", "pWTK_Blatt", "Ort"] and {tuple(r) for r in got.collect()} == {(1, 83, "Köln"), (2, None, None)}
