"""The text operators against plain versions of their rules, on small rows made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import numpy as np
import pyarrow as pa
import pytest

from leserkreis.llm import decontaminate, exact_dedup, language, license_scan, mixing, ngram_join, quality, suffix_dedup
from leserkreis.llm.textbatch import shingle_sets, text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string, spans int"


def invented_words(seed, n):
    """Made-up words, so that texts look like prose without being any."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    base = invented_words(1, 400)
    near = base[:200] + ["changed"] + base[201:]
    passage = " ".join(invented_words(2, 90))
    rows = [
        " ".join(base), " ".join(base), " ".join(near), "  ".join(base) + "\n", " ".join(base[:330]), " ".join(base[:300]),
        None, "", " \t\n", "...", "one two", "One  TWO", "a", "ÄÖ ß 漢字 и", "x" * 3000, "x" * 900, "ab" * 700, "tab\tab " * 300,
        " ".join(invented_words(3, 60)) + " " + passage, passage + " " + " ".join(invented_words(4, 70)), " ".join(invented_words(5, 6000)),
        *(" ".join(invented_words(s, 12)) for s in range(10, 20)), *(" ".join(base[k : k + 150]) for k in range(0, 200, 10)),
    ]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", 0, "clash", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_by_id(frame):
    rows = frame.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def every_slot(docs):
    """All slots of the texts, as if each were a common one."""
    column = pa.array([r.text for r in docs.select("text").collect()])
    return np.unique(np.concatenate([ngram_join._slots(*shingle_sets(data, at))[2] for _, _, data, at in text_slices(column)]))


@pytest.mark.parametrize("all_common", [False, True])
def test_near_duplicates_are_the_components_of_all_links(docs, texts, all_common, monkeypatch):
    if all_common:
        monkeypatch.setattr(ngram_join, "_common_slots", every_slot)
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = rows_by_id(ngram_join.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in texts}


def without_repeats(texts, length=400):
    """Bytes, removed bytes, removed runs and digest of the rest for every text, from all strings of `length` bytes."""
    seen, expected = collections.Counter(), {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for t in data.values():
        seen.update(t[k : k + length] for k in range(len(t) - length + 1))
    for i, t in data.items():
        gone = set()
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone.update(range(k, k + length))
        runs = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(t), len(gone), runs, hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest())
    return expected


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 2])
def test_repeated_strings_are_removed_wherever_they_start(docs, texts, crowd):
    got = rows_by_id(suffix_dedup.cut_repeats(docs, crowd=crowd))
    assert {i: tuple(r)[1:] for i, r in got.items()} == without_repeats(texts)


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 20])
def test_passages_in_many_different_texts(spark, crowd):
    long, short = (" ".join(invented_words(s, 200))[:n] for s, n in ((50, 450), (51, 390)))
    around = [" ".join(invented_words(1000 + i, 60)) for i in range(360)]
    texts = {i: f"{around[2 * i]}<{(long, short, '')[i % 3]}>{around[2 * i + 1]}" for i in range(180)}
    got = rows_by_id(suffix_dedup.cut_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5), crowd=crowd))
    assert {i: tuple(r)[1:] for i, r in got.items()} == without_repeats(texts)
    assert all((r.n_removed >= 450) == (i % 3 == 0) and (r.n_removed == 0) == (i % 3 > 0) for i, r in got.items())


def test_exact_copies_differ_in_white_space_only(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    got = rows_by_id(exact_dedup.exact_duplicates(docs))
    for i in texts:
        copies = [j for j in texts if plain[j] == plain[i]]
        keep = min(copies, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(got[i])[1:] == (keep, len(copies), i == keep, hashlib.sha256(plain[i].encode()).hexdigest())


def test_trie_gives_the_same_owners_when_it_spills():
    rng = random.Random(3)
    keys = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) * rng.randint(1, 40) for _ in range(3000)]
    small, plain = exact_dedup.PatriciaTrie(max_bytes=20_000), {}
    for k, key in enumerate(keys):
        owner = (rng.randint(1, 5), -k, 1)
        small.insert(key, owner)
        plain[key] = exact_dedup.better(plain[key], owner) if key in plain else owner
    found = list(small.items())
    assert len(found) == len(plain) and dict(found) == plain


def test_license_phrases_and_misspelt_notices(spark):
    rows = [
        (1, "Released under the MIT-License. See apache license, version 2!"), (2, "Relesed undr the MIT license"), (3, None),
        (4, "cc by nc by nc"), (5, "submit licenses under the mit licensee"), (6, "cc_by_nc CC BY NC"),
    ]
    got = rows_by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (10, 2, 1, 6, "apache-2,mit")
    assert (got[2].n_base, got[2].first_word, got[2].base_labels, got[2].labels) == (0, None, "", "mit") and 0.8 < got[2].score < 1
    assert [(s.first_word, s.end_word) for s in got[2].spans] == [(0, 5)]
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0)
    assert (got[4].n_base, got[4].first_word, got[6].n_base, got[6].last_word) == (1, 0, 2, 3)
    assert got[5].n_base == 0


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    sources = [None, "big", "big", "big", "small", "tiny"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), sources[i % 6]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mix = mixing.Mix(frame, shards=8)
    words = collections.Counter()
    for _, t, s in rows:
        words["none" if s is None else "=" + s] += len(t.split())
    targets = {r.source_key: r.target for r in mix.targets.collect()}
    assert abs(sum(targets.values()) - 1.5 * sum(words.values())) < 1 and all(targets[k] <= 2 * words[k] for k in words)
    taken, copies = collections.Counter(), collections.Counter()
    sizes = {i: len(t.split()) for i, t, _ in rows}
    out = mixing.mix_documents(frame, shards=8).collect()
    for r in out:
        taken["none" if r.source is None else "=" + r.source] += sizes[r.doc_id]
        copies[r.doc_id, r.copy] += 1
    assert all(abs(taken[k] - targets[k]) <= 60 for k in words)
    assert set(copies.values()) == {1} and {c for _, c in copies} <= {0, 1}
    shards = collections.Counter(r.shard for r in out)
    assert len(shards) == 8 and max(shards.values()) < 1.5 * min(shards.values())
    again = mixing.mix_documents(frame.repartition(7), shards=8).collect()
    assert {(r.doc_id, r.copy, r.shard) for r in again} == {(r.doc_id, r.copy, r.shard) for r in out}


def test_targets_reshare_what_full_sources_leave():
    got = mixing.mixing_targets({"=a": 100, "=b": 100, "none": 100})
    assert got["=a"] == 200 and got["=b"] == pytest.approx(500 / 3) and got["none"] == pytest.approx(250 / 3)


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(5)
    make = lambda parts, n: " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))
    one, two = ["sch", "ung", "ein", "keit"], ["ción", "que", "llo", "ado"]
    rows = [(i, make(one, 40), "aa") for i in range(50)] + [(i, make(two, 40), "bb") for i in range(50, 100)]
    frame = lambda r: spark.createDataFrame(r, "doc_id long, text string, lang string")
    model = language.learn_languages(frame(rows))
    tests = [(1, make(one, 30), None), (2, make(two, 9), None), (3, make(one, 20) + " " + make(two, 30), None), (4, None, None), (5, "12 ²½ !", None), (6, "", None)]
    got = rows_by_id(language.identify_languages(frame(tests), model))
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert [(s.lang, s.first_word, s.n_words) for s in got[3].spans] == [("aa", 0, 20), ("bb", 20, 30)] and got[4].score == 0
    assert {r.lang_pred for r in language.identify_languages(frame(tests), language.learn_languages(frame([]))).collect()} == {"und"}


def test_benchmark_items_are_found_word_for_word_and_reworded(spark):
    items = [invented_words(100 + k, 40) for k in range(12)]
    filler = lambda s, n: invented_words(1000 + s, n)
    reworded = [w for k, w in enumerate(items[1]) if k % 6 != 5]
    rows = [
        (1, " ".join(filler(1, 77) + items[0] + filler(2, 90))), (2, " ".join(filler(3, 20) + reworded + filler(4, 50))),
        (3, " ".join(filler(5, 300))), (4, " ".join(filler(6, 50) + items[2][:12] + filler(7, 50))), (5, None), (6, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*((k, " ".join(w).upper()) for k, w in enumerate(items)), (99, None), (98, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == {(1, 0), (2, 1)}
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0 and decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_all_items_of_a_large_benchmark_are_found(spark):
    items = [" ".join(invented_words(2000 + k, 40)) for k in range(1200)]
    rows = [(k, " ".join([*invented_words(9000 + k, k % 50), text, *invented_words(5000 + k, 30)])) for k, text in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(len(items))]


def test_a_benchmark_larger_than_a_pass_is_found_whole(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 1 << 20)
    items = [(k, " ".join(invented_words(6000 + k, 30))) for k in range(250)]
    docs = spark.createDataFrame(items, "doc_id long, text string")
    passes = []
    compare = decontaminate._compare
    monkeypatch.setattr(decontaminate, "_compare", lambda docs, blocks, *rest: passes.append(len(blocks)) or compare(docs, blocks, *rest))
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k, _ in items] and len(passes) > 1


def test_items_of_frequent_words_are_found(spark):
    spread, common = invented_words(300, 40), sorted(set(invented_words(301, 60)))
    texts = []
    for k in range(300):
        own = random.Random(k).sample(common, 30)
        texts.append(invented_words(4000 + k, 40) + (spread if k % 3 == 0 else []) + [w for pair in zip(own, invented_words(5000 + k, 30)) for w in pair])
    texts[1] += common[:40] + invented_words(302, 40)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(spread)), (1, " ".join(common[:40]))], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([(1, 1), *((k, 0) for k in range(0, 300, 3))])
    assert all(0 < r.cosine < 1.0001 for r in found)


def test_common_subsequence_agrees_with_the_table():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(a, b) == table[-1][-1]


def test_quality_of_texts_held_out(spark):
    good = lambda s: (" ".join(invented_words(s, 60)) + ". ").capitalize() * 2
    junk = lambda s: "$$$ | ".join(invented_words(s, 50)).upper()
    rows = [(i, junk(i) if i % 4 == 0 else good(i)) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    got = rows_by_id(quality.score_quality(docs, quality.co_train(docs, labels)))
    assert sum(got[i].kept == (i % 4 != 0) for i in range(200, 400)) >= 196
    assert got.keys() == {i for i, _ in rows} and all(0 <= r.quality_score <= 1 for r in got.values())
    assert {r.quality_score for r in quality.score_quality(docs, quality.co_train(docs, labels.limit(0))).collect()} == {0.5}


def test_empty_tables_give_empty_results(nothing):
    for job in (ngram_join.near_duplicates, suffix_dedup.cut_repeats, exact_dedup.exact_duplicates, license_scan.scan_licenses, mixing.mix_documents):
        assert job(nothing).count() == 0, job


def test_repeated_rows_do_not_break_the_operators(docs):
    twice = docs.union(docs)
    for job in (ngram_join.near_duplicates, suffix_dedup.cut_repeats, exact_dedup.exact_duplicates, license_scan.scan_licenses):
        assert job(twice).count() >= twice.count(), job
