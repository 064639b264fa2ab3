"""The latent space of all passages, on texts made up for the tests."""

import random

import numpy as np

from leserkreis.llm import decontaminate
from leserkreis.llm.textbatch import text_slices
from tests.llm.test_text_operators import invented_words


def topic_texts(seed=11, topics=20, notions=120):
    """Words that all topics use, pairs of words for the same notion by topic, and a function that writes about a topic."""
    rng = random.Random(seed)
    words = sorted(set(invented_words(seed, 40_000)))
    rng.shuffle(words)
    common, words = words[:30], iter(words[30:])
    pairs = [[(next(words), next(words)) for _ in range(notions)] for _ in range(topics)]
    return rng, common, pairs, lambda topic, n: [rng.choice(common) if rng.random() < 0.6 else rng.choice(pairs[topic])[rng.randrange(2)] for _ in range(n)]


def test_items_with_other_words_for_the_same_notions_are_found_by_the_latent_space(spark):
    rng, common, pairs, write = topic_texts()
    docs, items = [(k, " ".join(write(k % 20, 200))) for k in range(1500)], []
    for k in range(40):
        item = [(word, word) for word in rng.choices(common, k=24)]
        for at, notion in zip(sorted(rng.sample(range(34), 14)) + [36, 38], rng.sample(pairs[k % 20], 16)):
            item.insert(at, notion)
        items.append((k, " ".join(word for word, _ in item)))
        docs.append((10_000 + k, " ".join(write(k % 20, rng.randrange(60)) + [word for _, word in item] + write(k % 20, 50))))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = [{(r.doc_id - 10_000, r.item_id) for r in decontaminate.find_leaks(docs, items, *limit).collect()} for limit in ((), (1.1,))]
    assert all(doc == item for doc, item in found[0]) and len(found[0]) >= 38
    assert len(found[1]) <= 8  # without the latent space


def test_the_space_holds_the_main_directions_of_the_matrix(spark):
    _, _, _, write = topic_texts(3, 8, 20)
    docs = spark.createDataFrame([(" ".join(write(k % 8, 10 + k)),) for k in range(200)] + [(None,), ("",)], "text string").repartition(3)
    space = decontaminate.learn_space(docs, rank=12)
    used = np.flatnonzero(space.place[:-1] < len(space.table) - 1)
    column = np.full(decontaminate.TERMS + 1, len(used))
    column[used] = np.arange(len(used))
    weights = np.eye(len(used) + 1, len(used), dtype=np.float32) * space.weights[used]
    slices = text_slices(docs.toArrow().column(0).combine_chunks())
    matrix = np.concatenate([decontaminate.Passages.of(*decontaminate._words(data, at)).sums(column, weights) for _, _, data, at in slices])
    basis = space.table[space.place[used]] / space.weights[used, None]
    basis /= np.linalg.norm(basis, axis=0)
    best = np.square(np.linalg.svd(matrix, compute_uv=False)[:12]).sum()
    assert np.square(matrix @ basis).sum() > 0.97 * best
