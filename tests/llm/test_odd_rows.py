"""Rows without ids, very long texts, and sizes beyond the usual, on rows made up for the tests."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from leserkreis.llm import decontaminate, exact_dedup, language, license_scan, ngram_join, quality, suffix_dedup, warc
from tests.llm.test_text_operators import invented_words


@pytest.fixture(scope="module")
def unnamed(spark):
    """Equal, near and different texts, some without an id."""
    base = invented_words(1, 150)
    rows = [(None, " ".join(base)), (None, " ".join(base)), (4, " ".join(base)), (9, " ".join(base[:149])), (None, None), (None, "a b"), (3, "a  b ")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_copies_of_rows_without_an_id(unnamed):
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(unnamed).collect())
    assert got == {(None, 4, 3, False): 2, (4, 4, 3, True): 1, (9, 9, 1, True): 1, (None, None, 1, True): 1, (None, 3, 2, False): 1, (3, 3, 2, True): 1}


def test_near_copies_and_repeats_of_rows_without_an_id(unnamed):
    near = Counter((r.doc_id, r.component_id) for r in ngram_join.near_duplicates(unnamed).collect())
    assert near == {(None, None): 4, (4, 4): 1, (9, 4): 1, (3, 3): 1}
    cut = suffix_dedup.cut_repeats(unnamed).collect()
    assert len(cut) == 7 and all((r.n_removed > 400) == (r.n_bytes > 400) for r in cut)


def test_pages_without_an_id_are_archived(spark, tmp_path):
    page = "<p>%s</p>" % " ".join(invented_words(2, 300))
    pages = spark.createDataFrame([(None, None, page), (7, "http://a.example/", page), (None, "x", None), (7, "http://a.example/", page)], "page_id long, url string, html string")
    got = Counter((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect())
    assert got == {(None, "revisit", 7): 1, (7, "response", None): 2, (None, "response", None): 1}
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_a_text_full_of_license_phrases_takes_seconds():
    text = b"cc by nc and " * 400_000
    began = time.process_time()
    found = license_scan._scan(text, [(b" cc by nc ", "cc")], [])
    assert found[:4] == (1_600_000, 400_000, 0, 1_599_996) and time.process_time() - began < 20


def test_many_languages_are_told_apart():
    scores = np.full((6, 300), -5.0, np.float32)
    scores[np.arange(6), [180, 180, 180, 299, 299, 299]] = 0
    assert language.best_languages(scores, np.array([0, 3, 6])).tolist() == [180] * 3 + [299] * 3
    assert language.best_languages(scores, np.array([0, 6]), penalty=1).tolist() == [180] * 3 + [299] * 3


def test_the_best_languages_beat_all_other_sequences():
    scores = np.random.default_rng(8).normal(size=(6, 3)).astype(np.float32)
    total = lambda chosen: sum(scores[k, x] for k, x in enumerate(chosen)) - 0.7 * sum(a != b for a, b in zip(chosen, chosen[1:]))
    every = np.indices((3,) * 6).reshape(6, -1).T.tolist()
    assert total(language.best_languages(scores, np.array([0, 6]), 0.7).tolist()) == pytest.approx(max(map(total, every)))


@pytest.mark.parametrize("length", [40, 65, 300, 700, 1500, 5000])
def test_benchmark_items_of_any_length_are_found(spark, length):
    items = [invented_words(length * 100 + k, length) for k in range(8)]
    around = lambda k: invented_words(7_000_000 + k, 37 * k % 100)
    reworded = lambda words, seed: [w if random.Random(seed + n).random() > 0.2 else "else" + w for n, w in enumerate(words)]
    texts = [around(k) + words + around(k + 50) for k, words in enumerate(items)]
    texts += [around(k) + reworded(words, 1000 * k) + around(k + 50) for k, words in enumerate(items)]
    texts += [around(k) + words[: length // 2] + around(k + 50) for k, words in enumerate(items)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found >= {(k, k) for k in range(8)} and found <= {(k + n, k) for k in range(8) for n in (0, 8)}
    assert len(found) >= 15


def test_all_texts_and_their_metadata_take_part_in_quality(spark):
    rows = [(k, " ".join(invented_words(k, 40)), "bad" if k % 3 == 0 else "good") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(60)], "doc_id long, quality int")
    model = quality.co_train(docs, labels)
    got = quality.score_quality(docs, model).where("doc_id >= 60").collect()
    assert sum((r.metadata_score > 0.5) == (r.doc_id % 3 != 0) for r in got) >= 530  # only the source tells
    counts = []
    for part in (docs, docs.union(docs)):
        counts.append(quality.lessons(part, [model.content, model.metadata], 0.6)[1])
    assert counts[0][0] > 400 and counts[1] == [2 * n for n in counts[0]]
    assert quality.score_quality(docs.limit(0), quality.co_train(docs.limit(0), labels)).count() == 0
