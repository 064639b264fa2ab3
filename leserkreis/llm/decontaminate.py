"""Find texts that contain benchmark items, word for word or paraphrased, by latent semantic retrieval.

Texts are cut into overlapping passages, and passages and items are TF-IDF vectors over hashed words, in which a word
counts once for an item and once for each half of a passage. A randomised singular value decomposition of the matrix of all
passages of all texts gives a small space in which words lie close that occur in the same surroundings. Spark sums up
the products with that matrix, so it never exists as a whole.

A passage is a candidate for an item if many of their weighty words are the same, or if fewer are but both lie in the same
direction of the latent space, as where a paraphrase has other words for the same things. Candidates are then read: the
longest common subsequence of their words has to cover most of the item, and the item's end, where its answer stands, has
to be there as well.

An item longer than a passage is searched for in pieces. If most of its words are there, most words of some piece are, so
the first such piece tells where the whole item has to be.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.textbatch import LOWER, SubstringHashes, text_slices, word_spans
from leserkreis.sources.staging import Staging

TERMS = 1 << 16
#: Words from the start of one passage half to the next; a passage has two halves.
HALF = 24
#: Most words of an item's piece.
PIECE = 64
#: Most pieces that are compared at a time.
BLOCK = 100
#: Bytes of items that a task holds at a time; more items take further passes over the texts.
PASS_BYTES = 64 << 20
#: Dimensions of the latent space, the terms it is made of (those that weigh most in all texts), and passes over the texts.
RANK, LATENT_TERMS, ROUNDS = 32, 1 << 13, 2
#: Least cosine of a candidate, by the item's length where the passage is longer; the same if the latent cosine is at least the third one.
COSINE, WEAK_COSINE, LATENT_COSINE = 0.3, 0.1, 0.6
#: Least part of an item's words in the common subsequence, and of its last words.
COVER, ANSWER, ANSWER_WORDS = 0.6, 0.5, 8
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, A-Z lower-cased, and the texts' offsets in them."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, _WORD)
    return SubstringHashes(data).of(starts, ends), bounds


@dataclass
class Passages:
    """Terms of the half passages of some texts, TERMS where there is no word, with a last row for no half."""

    terms: np.ndarray
    first: np.ndarray  # first word of every half
    text: np.ndarray
    paired: np.ndarray  # whether the next half belongs to the same text; both together are a passage

    @staticmethod
    def of(words: np.ndarray, bounds: np.ndarray) -> Passages:
        n = -(-np.diff(bounds) // HALF)
        text = np.repeat(np.arange(len(n)), n)
        first = bounds[:-1][text] + HALF * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
        half = np.searchsorted(first, np.arange(len(words)), side="right") - 1
        terms = np.full((len(first) + 1, HALF), TERMS, np.int32)
        terms[half, np.arange(len(words)) - first[half]] = words % np.uint64(TERMS)
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = TERMS  # a word said over and over counts once
        return Passages(terms, first, text, np.append(text[1:] == text[:-1], [False]) if len(text) else np.zeros(0, bool))

    def sums(self, place: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Sum of the terms' rows of a table for every passage; `place` has the row of every term."""
        total = np.zeros((len(self.terms), table.shape[1]), np.float32)
        found = np.empty_like(total)
        for rows in place[self.terms.T]:
            total += np.take(table, rows, axis=0, out=found, mode="clip")
        return total[:-1] + total[1:] * self.paired[:, None]

    def length(self, passage: int, weights: np.ndarray) -> float:
        """Length of a passage's vector."""
        held, n = np.unique(self.terms[passage : passage + 1 + self.paired[passage]], return_counts=True)
        return float(np.linalg.norm(n * weights[held]))


@dataclass
class LatentSpace:
    """Weight of every term, and the coordinates of the latent terms; the last of each stands for no term and is 0."""

    weights: np.ndarray
    place: np.ndarray
    table: np.ndarray


def count_terms(docs: DataFrame) -> np.ndarray:
    """How many words of all texts have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words, _ = _words(data, offsets)
                counts += np.bincount((words % np.uint64(TERMS)).astype(np.int64), minlength=TERMS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TERMS)
    counts[rows["term"].to_numpy(int)] = rows["n"]
    return counts


def _spread(docs: DataFrame, space: LatentSpace) -> np.ndarray:
    """The matrix of all passages times the space's table, times its own transpose but for the terms' weights.

    The sums leave the tasks as whole numbers, so that their order does not matter.
    """
    names = [f"c{k}" for k in range(space.table.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(space.table.shape)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                passages = Passages.of(*_words(data, offsets))
                near = passages.sums(space.place, space.table)
                near[1:] += near[:-1] * passages.paired[:-1, None]  # a half belongs to the passage before, too
                rows = space.place[passages.terms[:-1]].ravel()
                for k, column in enumerate(near.T):
                    total[:, k] += np.bincount(rows, np.repeat(column, HALF), len(total))
        total = np.rint(total[:-1] * 1024).astype(np.int64)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], names=["term", *names])

    sums = docs.select("text").mapInArrow(run, ", ".join(f"{c} long" for c in ["term", *names]))
    rows = sums.groupBy("term").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    total = np.zeros((len(space.table) - 1, len(names)))
    total[rows["term"].to_numpy(int)] = rows[names]
    return total / 1024


def learn_space(docs: DataFrame, rank: int = RANK, rounds: int = ROUNDS) -> LatentSpace:
    """Randomised singular value decomposition of the TF-IDF matrix of all passages.

    A random block of `rank` directions is multiplied with the matrix and its transpose in every round. In the last one
    the products also tell the singular values; the directions are divided by them, so that frequent surroundings
    count no more than rare ones. A term weighs the logarithm of all words over those with the term, which is above 0
    also for the words of a passage that very many texts share.
    """
    counts = count_terms(docs)
    weights = np.append(np.log1p((1 + counts.sum()) / (1 + counts)), 0).astype(np.float32)
    used = np.argsort(-counts * np.square(weights[:-1]), kind="stable")[:LATENT_TERMS]
    used = used[counts[used] > 0]
    place = np.full(TERMS + 1, len(used), np.int32)
    place[used] = np.arange(len(used))
    weight = weights[used, None].astype(float)

    def space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(weights, place, np.append(weight * basis, np.zeros((1, basis.shape[1])), axis=0).astype(np.float32))

    products = np.random.default_rng(7).standard_normal((len(used), rank))
    for _ in range(rounds if len(used) else 0):
        basis = np.linalg.qr(products)[0]
        products = weight * _spread(docs, space(basis))
    if not len(used):
        return space(products)
    sizes, turn = np.linalg.eigh(basis.T @ products)
    real = sizes > 1e-6 * sizes.max()
    left, values, _ = np.linalg.svd(products @ turn[:, real] / np.sqrt(sizes[real]), full_matrices=False)
    return space(left / values)


@dataclass
class ItemBlock:
    """Pieces of benchmark items, and the items' words."""

    pieces: list[tuple[int, int, int]]  # item (its place in `ids`), first and end word
    ids: list[int]
    queries: list[list[int]]
    place: np.ndarray  # row of every term in the table; the last row is 0, for terms that no item has and for no term
    table: np.ndarray  # what a term adds to the product with each piece
    lengths: np.ndarray
    latent: np.ndarray  # direction of every piece in the latent space

    @staticmethod
    def of(pieces: list[tuple[int, int, int]], ids: list[int], queries: list[np.ndarray], space: LatentSpace) -> ItemBlock:
        held = sorted({item for item, _, _ in pieces})
        pieces = [(held.index(item), begin, end) for item, begin, end in pieces]
        ids, queries = [ids[k] for k in held], [queries[k] for k in held]
        used, column = np.unique(np.concatenate([queries[k][a:b] for k, a, b in pieces]) % np.uint64(TERMS), return_inverse=True)
        rows = np.zeros((len(pieces), len(used)), np.float32)
        rows[np.repeat(np.arange(len(pieces)), [b - a for _, a, b in pieces]), column] = 1
        latent = rows @ space.table[space.place[used]]
        rows *= space.weights[used]
        lengths = np.linalg.norm(rows, axis=1)
        place = np.full(TERMS + 1, len(used), np.int32)
        place[used] = np.arange(len(used))
        table = np.append((rows / lengths[:, None] * space.weights[used]).T, np.zeros((1, len(pieces)), np.float32), axis=0)
        return ItemBlock(pieces, ids, [q.tolist() for q in queries], place, table, lengths, _directions(latent))


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def item_blocks(benchmark: DataFrame, space: LatentSpace) -> DataFrame:
    """The items that have words, in pickled blocks of at most BLOCK pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, queries = [], []
            for low, high, data, offsets in text_slices(batch.column(1)):
                words, bounds = _words(data, offsets)
                for item, begin, end in zip(batch.column(0)[low:high].to_pylist(), bounds[:-1], bounds[1:]):
                    if begin < end:
                        ids.append(item)
                        queries.append(words[begin:end])
            cuts = [np.linspace(0, len(q), -(-len(q) // PIECE) + 1).astype(int).tolist() for q in queries]
            pieces = [(k, a, b) for k, cut in enumerate(cuts) for a, b in zip(cut, cut[1:])]
            for k in range(0, len(pieces), BLOCK):
                block = ItemBlock.of(pieces[k : k + BLOCK], ids, queries, space)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    return items.repartition(-(-items.count() // BLOCK) or 1).mapInArrow(run, "block binary")


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a whole column of the table per step in one integer's bits."""
    where: dict[int, int] = {}
    for k, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for x in b:
        match = row & where.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, latent_cosine: float = LATENT_COSINE) -> DataFrame:
    """doc_id, item_id, cosine and cover of every benchmark item that a text contains.

    cover is the part of the item's words that the text has in the same order within a passage. `benchmark`
    (item_id, text) is the set of queries; the driver and the tasks hold about PASS_BYTES of it at a time. Passages
    with few of an item's weighty words are read if their latent cosine is `latent_cosine` at least. Items
    and texts without words match nothing; equal items are all reported. Only doc_id and text of `docs` are read.
    """
    space = learn_space(docs)
    found, blocks, size = [], [], 0
    for row in item_blocks(benchmark, space).toLocalIterator():
        if blocks and size + len(row.block) > PASS_BYTES:
            found.append(Staging(docs.sparkSession, "leaks").keep(_compare(docs, blocks, space, latent_cosine)))
            blocks, size = [], 0
        blocks.append(pickle.loads(row.block))
        size += len(row.block)
    return reduce(DataFrame.unionAll, found, _compare(docs, blocks, space, latent_cosine))


def _compare(docs: DataFrame, blocks: list[ItemBlock], space: LatentSpace, latent_cosine: float) -> DataFrame:
    """The leaks of some blocks of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, best = batch.column(0).to_pylist(), {}
            for low, _, data, offsets in text_slices(batch.column(1)):
                words, bounds = _words(data, offsets)
                read: dict[tuple[int, int], int] = {}
                passages = Passages.of(words, bounds)
                for number, item, query, piece, product in _candidates(passages, space, blocks, latent_cosine):
                    k, begin = int(passages.text[number]), int(passages.first[number])
                    end = begin + 2 * HALF
                    around = max(0, piece[1] - piece[0] - HALF)  # a piece longer than half a passage reaches beyond it
                    near = lambda low, high: words[max(bounds[k], low) : min(bounds[k + 1], high)].tolist()
                    passage = near(begin - around, end + around)
                    if piece != (0, len(query)):
                        part = query[piece[0] : piece[1]]
                        start = begin - piece[0]
                        # Pieces of one place are about as far apart in the text as in the item.
                        if abs(read.get((k, item), math.inf) - start) < HALF or common_subsequence(part, passage) < COVER * len(part):
                            continue
                        read[k, item] = start
                        slack = around + len(query) // 4
                        passage = near(start - slack, start + len(query) + 2 * HALF + slack)
                    cover = common_subsequence(query, passage) / len(query)
                    answer = query[-ANSWER_WORDS:]
                    if cover >= COVER and common_subsequence(answer, passage) >= ANSWER * len(answer):
                        key, cosine = (doc_ids[low + k], item), product / passages.length(number, space.weights)
                        best[key] = max(best.get(key, (0.0, 0.0)), (cover, cosine))
            rows = [(d, i, cosine, cover) for (d, i), (cover, cosine) in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int64()] * 2 + [pa.float64()] * 2)],
                names=["doc_id", "item_id", "cosine", "cover"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, cosine double, cover double")


def _candidates(
    passages: Passages, space: LatentSpace, blocks: list[ItemBlock], latent_cosine: float
) -> Iterator[tuple[int, int, list[int], tuple[int, int], float]]:
    """Passages close to a piece: number, item, the item's words, the piece's place in them, product with the piece's direction."""
    if not len(passages.first):
        return
    length = np.square(space.weights[passages.terms]).sum(axis=1)
    length = np.sqrt(length[:-1] + length[1:] * passages.paired)
    latent = _directions(passages.sums(space.place, space.table))
    for block in blocks:
        products = passages.sums(block.place, block.table)
        # An item of common words is short beside the rare ones around it: a passage longer than the item counts as long as it.
        least = np.minimum(length[:, None], block.lengths)
        passage, piece = np.nonzero(products >= WEAK_COSINE * least)
        product = products[passage, piece]
        close = product >= COSINE * least[passage, piece]
        close |= np.einsum("ij,ij->i", latent[passage], block.latent[piece]) >= latent_cosine
        for at, k, value in zip(passage[close].tolist(), piece[close].tolist(), product[close].tolist()):
            item, *place = block.pieces[k]
            yield at, block.ids[item], block.queries[item], tuple(place), value
