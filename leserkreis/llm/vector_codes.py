"""Compress vectors to one code digit per part, with codebooks trained on all of them.

Vectors are cut into equal parts, and every part is replaced by the nearest entry of its position's codebook. The
distances are found on a trie: the distinct parts of a position in lexicographic order are its leaves, and the parts that
begin with the same components share the path to them. The distances from all entries to a path are summed up
once for everything below it. Leaves take the nearest entry and add their components, times the number of vectors
that have them, to the entry's sums. Only these sums leave the tasks.

All arithmetic is on integers (components times 4096, rounded down), so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Leaves of a trie whose distances are held at a time.
BLOCK_LEAVES = 1 << 14
#: Vectors whose parts share a trie.
TRIE_VECTORS = 1 << 16


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and component."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers between commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite)


def _components(column: pa.Array) -> np.ndarray:
    """Vectors as integers by row and component; all have to have the same length."""
    lengths = np.unique(np.diff(column.offsets.to_numpy()))
    if len(lengths) > 1 or (len(lengths) and lengths[0] % PARTS):
        raise ValueError(f"vectors need one length that {PARTS} divides, found {lengths.tolist()}")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def build_trie(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct parts in lexicographic order, how often each occurs, and the leaf of every given part."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)])[: len(parts)]
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return ranked[new], np.bincount(leaf), leaf


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry of every leaf, the lower number where several are nearest.

    Leaves in lexicographic order are the trie's depth-first order. They are visited in blocks; within a block the
    nodes of a depth take over the sums of their parents and add their own component's distances.
    """
    found = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for low in range(0, len(leaves), BLOCK_LEAVES):
        block = leaves[low : low + BLOCK_LEAVES]
        begins = np.zeros(len(block), bool)
        begins[0] = True
        node, sums = np.zeros(len(block), np.int64), np.zeros((1, len(entries)), np.int64)
        for depth in range(block.shape[1]):
            begins[1:] |= block[1:, depth] != block[:-1, depth]
            first = np.flatnonzero(begins)
            sums = sums[node[first]] + np.square(block[first, depth, None] - entries[:, depth])
            node = np.cumsum(begins) - 1
        entry = sums.argmin(axis=1)
        found[0][low : low + len(block)] = entry[node]
        found[1][low : low + len(block)] = sums[np.arange(len(sums)), entry][node]
    return found


def _tries(vectors: DataFrame, vector: str) -> DataFrame:
    """Leaves of the tries of every part position, in order, with the number of vectors that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> Iterator[pa.RecordBatch]:
            for position, parts in enumerate(np.split(np.concatenate(held), PARTS, axis=1)):
                leaves, n, _ = build_trie(parts)
                offsets = np.arange(0, leaves.size + 1, leaves.shape[1], dtype=np.int32)
                columns = [np.full(len(leaves), position, np.int32), pa.ListArray.from_arrays(offsets, leaves.ravel()), n]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names=["position", "leaf", "n"])
            held.clear()

        for batch in batches:
            if batch.num_rows:
                held.append(_components(batch.column(0)))
            if sum(map(len, held)) >= TRIE_VECTORS:
                yield from rows()
        if held:
            yield from rows()

    return vectors.select(vector).mapInArrow(run, "position int, leaf array<long>, n long")


def _entry_sums(tries: DataFrame, books: np.ndarray) -> DataFrame:
    """Summed components of the leaves nearest to every entry, and the number of vectors they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            position, n = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            leaves = batch.column(1).flatten().to_numpy().reshape(len(n), -1)
            for k in np.unique(position):
                mine = position == k
                entry, _ = nearest_entries(leaves[mine], books[k])
                np.add.at(sums[k], entry, leaves[mine] * n[mine, None])
                np.add.at(counts[k], entry, n[mine])
        place = np.indices(books.shape).reshape(3, -1)
        columns = [*place, sums.ravel(), np.repeat(counts.ravel(), books.shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["part", "entry", "component", "total", "n"])

    moved = tries.mapInArrow(run, "part long, entry long, component long, total long, n long")
    return moved.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def train_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> Codebooks:
    """Codebooks that start from the vectors with the smallest keys and follow the means of the parts next to them.

    Rows with an unusable vector do not count (`whole_vectors`), nor do null keys at the start. Of equal keys the
    smaller vector comes first. With fewer vectors than entries the codebooks are shorter. An entry that no part
    is nearest to stays. Components may go up to about 100,000, so that squared distances fit 64 bits.
    """
    usable = whole_vectors(vectors.select(key, vector), vector)
    start = usable.where(F.col(key).isNotNull()).orderBy(key, vector).limit(ENTRIES).select(vector).toArrow()
    if not start.num_rows:
        return Codebooks(np.zeros((PARTS, 0, 0), np.int64))
    books = np.stack(np.split(_components(start.column(0).combine_chunks()), PARTS, axis=1))
    tries = Staging(vectors.sparkSession, "vector-tries").keep(_tries(usable, vector))
    for _ in range(ROUNDS):
        moved = _entry_sums(tries, books).where("n > 0").toPandas()  # at most one row per component of the codebooks
        at = tuple(moved[c].to_numpy() for c in ("part", "entry", "component"))
        books = books.copy()
        books[at] = moved["total"].to_numpy() // moved["n"].to_numpy()
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """All other columns of the rows with a usable vector, with its code and error.

    The code has two hexadecimal digits per part, the number of the nearest entry; the error is the sum of the parts'
    squared distances to their entries.
    """
    usable = whole_vectors(vectors, vector)
    if not books.entries.shape[1]:
        return usable.drop(vector).limit(0).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})
    others = [c for c in vectors.columns if c != vector]
    entries = books.entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.split(_components(batch.column(0)), PARTS, axis=1) if batch.num_rows else []
            digits, error = np.zeros((batch.num_rows, PARTS), np.uint8), np.zeros(batch.num_rows, np.int64)
            for k, part in enumerate(parts):
                leaves, _, leaf = build_trie(part)
                entry, distance = nearest_entries(leaves, entries[k])
                digits[:, k] = entry[leaf]
                error += distance[leaf]
            code = pa.array([row.tobytes().hex() for row in digits], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(error)], names=[*others, "code", "error"])

    kinds = ", ".join(f"`{c}` {kind}" for c, kind in usable.select(*others).dtypes)
    return usable.select(vector, *others).mapInArrow(run, f"{kinds}, code string, error long")
