"""Web addresses and archives on small pages made up for the tests."""

import hashlib
import io

import pytest

from leserkreis.llm import url_filter, warc


def test_longest_rule_for_host_and_path_wins(spark):
    rules = [url_filter.domain_rule("allow", "org", "/"), url_filter.domain_rule("block", "example.org", "/es/"), url_filter.UrlRule("ads", "block", ("*.ads.*",))]
    urls = {
        "https://A.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://notorg/": ("notorg", "/", None, "allow"),
        "http://x.com/.org/": ("x.com", "/.org/", None, "allow"),
        "http://x.ads.com/a": ("x.ads.com", "/a", "ads", "block"),
        "http://x.com/.ads.": ("x.com", "/.ads.", None, "allow"),
        "a://b://c": ("b:", "//c", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://ü.org/" + "é" * 5000: ("ü.org", "/" + "é" * 5000, "org/", "allow"),
    }
    rows = [(u, "clash") for u in urls] + [(None, "clash")]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "url string, rule string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls | {None: ("", "", None, "allow")}
    assert url_filter.filter_urls(spark.createDataFrame([], "url string"), rules).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame(rows, "url string, rule string"), []).where("rule is null").count() == len(rows)


def test_globs_across_word_borders():
    automaton = url_filter.GlobAutomaton(["a" * 70 + "*b", "*x", "ab"])
    got = automaton.match([b"a" * 70 + b"b", b"a" * 70 + b"/cb", b"a" * 69 + b"b", b"yx", b"/x", b"ab", b""])
    assert got.tolist() == [[True, False, False], [True, False, False], [False] * 3, [False, True, False], [False] * 3, [False, False, True], [False] * 3]


def test_archived_pages_come_back(spark, out_dir):
    long = "<p>made up</p>" * 100
    pages = [(i, f"http://x.org/{i} a", f"<html>{i}" + "text " * i) for i in range(300)]
    pages += [(500, None, long), (501, "u", long), (502, "u", long), (503, "u", None), (504, "u", "same"), (505, "u", "same"), (506, "u", "é" * 600)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{out_dir}/archive")
    files = spark.createDataFrame(files.collect(), files.schema)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(files).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        holder = 502 if i in (500, 501) else None
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if holder else "response", holder)
    assert len(got) == len(pages)


def test_records_are_single_frames_after_a_dictionary():
    html = [("<html><head><title>made up</title></head><body>" + f"<p>page {i}</p>" * (i % 50)).encode() for i in range(2000)]
    records = [warc.make_record(i, "http://x.org/", h, hashlib.sha1(h).hexdigest(), None, "2020-01-01T00:00:00Z") for i, h in enumerate(html)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(records)) == (2000, sum(map(len, records)))
    assert int.from_bytes(out.getvalue()[:4], "little") == warc.SKIPPABLE
    out.seek(0)
    assert [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(out)] == html


def test_damaged_payload_is_noticed(spark, out_dir):
    record = warc.make_record(1, "u", b"payload", hashlib.sha1(b"other").hexdigest(), None, "2020-01-01T00:00:00Z")
    with open(f"{out_dir}/x.warc.zst", "wb") as out:
        warc.write_archive(out, iter([record]))
    files = spark.createDataFrame([(f"{out_dir}/x.warc.zst",)], "path string")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archives(files).collect()
