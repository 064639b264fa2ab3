"""Fingerprints, vector codes and resampling against plain versions of their rules, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from leserkreis.llm import resample, simhash, vector_codes, words

ODD_TEXTS = [None, "", " \t\n", "...", "one", "one two", "One  TWO", "ÄÖ ß 漢字 и", "a_b c-d\x7fe", "tab\tab " * 300, "x" * 3000]


def prose(rng, n, pool=300):
    return ["w%d" % (rng.randrange(pool) ** 2 % 1009) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    rows = list(ODD_TEXTS)
    for length in (25, 60, 400):
        base = prose(rng, length)
        for _ in range(40):  # copies with a few changed words
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(length)] = "changed%d" % rng.randrange(50)
            rows.append(" ".join(copy))
    rows += [" ".join(prose(rng, rng.randint(1, 80))) for _ in range(100)]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "clash", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, cell long, mark string").repartition(5)


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_are_grouped(docs, texts):
    marks = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_fingerprints(docs).collect()}
    assert got == {i * 3: (f"{marks[i]:016x}", group[i] * 3) for i in range(len(texts))}
    assert len(set(group)) < len(set(marks))  # some groups hold different fingerprints


def test_no_close_pair_misses_a_common_cell(spark):
    rng = random.Random(5)
    marks = set()
    for _ in range(150):
        mark = rng.getrandbits(64)
        marks |= {mark, *(mark ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(3))}
    dense = rng.getrandbits(64)  # a crowded cell: neighbours in every direction
    marks |= {dense ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)}
    signed = np.array(sorted(marks), np.uint64).view(np.int64).tolist()
    links = simhash._close_marks(spark.createDataFrame([(m,) for m in signed], "mark long")).collect()

    def groups(pairs):
        group = {m: m for m in signed}
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {m: low if g == high else g for m, g in group.items()}
        return group

    bits = np.array(signed)
    true = [(a, b) for a in signed for b in bits[np.bitwise_count(bits ^ a) <= 3].tolist()]
    assert {(r.a, r.b) for r in links} <= set(true) and groups(links) == groups(true)
    crowded = np.array([m for m in signed if (m ^ dense) % (1 << 64) < 1 << 20])
    assert len(simhash._holding_links(crowded)[0]) == len(crowded) - 1 > 100


def test_rows_without_id_and_repeated_rows_have_fingerprints(spark, docs):
    rows = [(None, "a b c"), (None, "q r s t"), (7, "A b  c"), (7, "A b  c"), (5, None), (9, "")]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == {(None, 7): 1, (None, None): 1, (7, 7): 2, (5, 5): 1, (9, 5): 1}
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_blocks_without_a_change(monkeypatch):
    text = " ".join(prose(random.Random(2), 5000))
    features = lambda: sorted(b for _, found in resample.feature_buckets(text) for b in found.tolist())
    whole = simhash.fingerprint(text), features()
    monkeypatch.setattr(words.word_blocks, "__defaults__", (50,))
    assert len(list(words.word_blocks(text, simhash._TABLE))) > 50
    assert (simhash.fingerprint(text), features()) == whole


def plain_codes(vectors):
    """Codes, errors and codebooks by the plain rule, with Python numbers."""
    kept = {k: [math.floor(x * 4096) for x in v] for k, v in sorted(vectors.items())}
    size = len(next(iter(kept.values()))) // 8
    cut = {k: [v[p * size : (p + 1) * size] for p in range(8)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:16]] for p in range(8)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(6):
        for p in range(8):
            near = {k: nearest(c[p], books[p])[1] for k, c in cut.items()}
            for e in range(len(books[p])):
                mine = [cut[k][p] for k in cut if near[k] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    found = {k: [nearest(c[p], books[p]) for p in range(8)] for k, c in cut.items()}
    return {k: ("".join("%02x" % i for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("steps", [3, 4000])  # few distinct values share long paths in the trie, many share none
def test_vector_codes_follow_the_plain_rule(spark, monkeypatch, steps):
    monkeypatch.setattr(vector_codes, "BLOCK_LEAVES", 37)
    rng = random.Random(steps)
    vectors = {k: [rng.randrange(-steps, steps) / steps for _ in range(24)] for k in rng.sample(range(900), 300)}
    vectors |= {k + 1000: v for k, v in list(vectors.items())[:50]}
    bad = [None, [None] * 24, [float("nan")] * 24, [0.5] * 23 + [float("inf")], [0.5] * 23 + [-float("inf")]]
    rows = [(k, v, "clash", 1) for k, v in vectors.items()] + [(-k, v, "clash", 1) for k, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string, n int").repartition(4)
    want, books = plain_codes(vectors)
    trained = vector_codes.train_codebooks(frame)
    coded = vector_codes.encode_vectors(frame, trained)
    assert trained.entries.tolist() == books
    assert trained.digest() == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want and coded.columns == ["vec_id", "leaf", "n", "code", "error"]


def test_few_and_no_vectors_have_codes(spark):
    frame = spark.createDataFrame([(2, [0.5] * 8), (1, [-0.5] * 8), (1, [-0.5] * 8), (None, [0.6] * 8)], "vec_id long, embedding array<float>")
    books = vector_codes.train_codebooks(frame)
    got = vector_codes.encode_vectors(frame, books).collect()
    assert books.entries.shape == (8, 3, 1) and {(r.vec_id, r.code[:2]) for r in got} == {(1, "00"), (2, "02"), (None, "02")}
    none = frame.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.train_codebooks(none)).count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.train_codebooks(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, embedding array<float>"))


def test_the_draw_follows_the_plain_rule(spark, docs, texts):
    goal = ["w1 w4 w9 w16 W25", None, "", "changed1 changed2 w36"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    features = lambda t: split(t) + [" ".join(p) for p in zip(split(t), split(t)[1:])]
    buckets = lambda t: [zlib.crc32(f.encode()) % 10000 for f in features(t)]
    s, t = (Counter(b for text in side for b in buckets(text)) for side in (texts, goal))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = {}
    for i, text in enumerate(texts):
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(b"7:%d" % (i * 3)).hexdigest()[:8], 16)
        want[i * 3] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i * 3 for i, text in enumerate(texts) if len(split(text)) >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(able[: 25 * len(able) // 100]):
        want[i][3] = place + 1
    got = resample.draw_documents(docs, spark.createDataFrame([(g,) for g in goal], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want and len(got) == len(texts)


def test_equal_scores_are_drawn_by_id_and_repeated_rows_count(spark):
    text = " ".join(["same"] * 30)
    frame = spark.createDataFrame([(4, text)] * 8 + [(None, text), (1, None), (None, None)], "doc_id long, text string")
    got = resample.draw_documents(frame, frame.limit(0).select("text")).collect()
    assert len(got) == 11 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert resample.draw_documents(frame.limit(0), frame.select("text")).count() == 0


def test_the_draw_moves_towards_the_target(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(("near" if i % 4 == 0 else "far") + str(rng.randrange(200)) for _ in range(40))) for i in range(400)]
    goal = spark.createDataFrame([(" ".join("near%d" % k for k in range(200)),)] * 20, "text string")
    got = resample.draw_documents(spark.createDataFrame(rows, "doc_id long, text string"), goal).where("rank is not null").collect()
    assert len(got) == 100 and sum(r.doc_id % 4 == 0 for r in got) > 60
