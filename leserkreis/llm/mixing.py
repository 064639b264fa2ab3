"""Mix sources to target weights, with exact quotas of blocks for every output shard.

The documents of a source fall into blocks by a hash. Whole blocks, and parts of one more, are taken until the
source's target is met. A splitting tree then deals the blocks to the output shards: at each node the numbers
of blocks per source are split between the two halves by a multivariate hypergeometric draw, so every shard gets
a fair share of every source. Shards draw their blocks from a random order and shuffle their documents.

The driver holds numbers per source and block only, at most twice `BLOCKS` per source, however large the source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging

WEIGHTS = (5, 2, 1)
BLOCKS = 1024
SHARDS = 256
_NO_SOURCE = "none"


def source_key() -> F.Column:
    """The source as a string that is never null, so that rows without a source join as well."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(_NO_SOURCE))


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source key and size: the words between white space, 0 for a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len((t.as_py() or b"").split()) for t in batch.column(2).cast(pa.binary())], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes], names=["doc_id", "source_key", "size"])

    plain = docs.select(F.col("doc_id").cast("long"), source_key().alias("source_key"), "text")
    return plain.mapInArrow(run, "doc_id long, source_key string, size long")


def mixing_targets(sizes: dict[str, int], weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> dict[str, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh `weights`, repeating, and share `share` times all words.
    A target stops at `most` times its source's words; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda k: (k == _NO_SOURCE, k.encode()))
    weight = {k: weights[i % len(weights)] for i, k in enumerate(order)}
    left, rest, targets = share * sum(sizes.values()), set(order), {}
    while rest:
        unit = left / sum(weight[k] for k in rest)
        full = {k: most * sizes[k] for k in rest if unit * weight[k] >= most * sizes[k]}
        if not full:
            return targets | {k: unit * weight[k] for k in rest}
        targets |= full
        left -= sum(full.values())
        rest -= set(full)
    return targets


def fill(blocks: dict[int, int], room: float, rng: np.random.Generator) -> tuple[list[int], float, int | None]:
    """Blocks, in random order, that fit into the room; the room left; the smallest block that did not fit."""
    taken, over = [], None
    for k in rng.permutation(sorted(blocks)).tolist():
        if 0 < room >= blocks[k]:
            taken.append(k)
            room -= blocks[k]
        elif over is None or blocks[k] < blocks[over]:
            over = k
    return taken, room, over


def deal(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks per source for every shard: halve the shards and split the quotas until one shard is left."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    mine = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return deal(mine, left, rng) + deal(quotas - mine, shards - left, rng)


class Mix:
    """A plan that says how often, and into which shards, each block of each source goes.

    `sizes` has doc_id, source_key and size of every document, `targets` a row per source with source_size and
    target. The plan depends on the documents and the seed only, so reruns agree. Documents of a source whose
    target is above its size are taken once or twice, others once or not at all.
    """

    def __init__(self, docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> None:
        self.spark, self.seed = docs.sparkSession, seed
        self.sizes = Staging(self.spark, "mixing").keep(count_words(docs))
        rng = np.random.default_rng(seed)
        words = self._sums(self.sizes.withColumn("piece", self._hash(0)))
        totals = {k: sum(blocks.values()) for k, blocks in words.items()}
        targets = mixing_targets(totals)
        self._divided = self.spark.createDataFrame([], "source_key string, divided int")
        passes = {k: min(int(targets[k] // totals[k]), 2) if totals[k] else 0 for k in sorted(totals)}
        first = {k: fill(words[k], targets[k] - passes[k] * totals[k], rng) for k in passes}
        rows = [(k, over) for k, (_, room, over) in first.items() if over is not None and room >= 1]
        self._divided = self.spark.createDataFrame(rows, "source_key string, divided int")
        parts = self._sums(self._with_piece(self.sizes).where(F.col("piece") >= BLOCKS))
        copies = []
        for k in passes:
            taken = first[k][0] + fill(parts.get(k, {}), first[k][1], rng)[0]
            pieces = [b for b in words[k] if (k, b) not in rows] + list(parts.get(k, {}))
            copies.append([(k, piece, c) for c in range(passes[k]) for piece in sorted(pieces)] + [(k, piece, passes[k]) for piece in taken])
        self.plan = self.spark.createDataFrame(self._assign(copies, shards, rng), "source_key string, piece int, copy int, shard int")
        self.targets = self.spark.createDataFrame(
            [(k, totals[k], float(targets[k])) for k in passes], "source_key string, source_size long, target double"
        )

    def _hash(self, level: int) -> F.Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(self.seed), F.lit(level)), F.lit(BLOCKS)).cast("int")

    def _with_piece(self, docs: DataFrame) -> DataFrame:
        """Number of the document's block, or from `BLOCKS` on of its part of the block that is divided."""
        piece = F.when(self._hash(0) == F.col("divided"), self._hash(1) + BLOCKS).otherwise(self._hash(0))
        # One row per source at most, which the driver holds already.
        return docs.join(F.broadcast(self._divided), "source_key", "left").withColumn("piece", piece).drop("divided")

    @staticmethod
    def _sums(pieces: DataFrame) -> dict[str, dict[int, int]]:
        sums: dict[str, dict[int, int]] = defaultdict(dict)
        for key, piece, words in pieces.groupBy("source_key", "piece").agg(F.sum("size")).collect():
            sums[key][piece] = words
        return sums

    @staticmethod
    def _assign(copies: list[list[tuple]], shards: int, rng: np.random.Generator) -> list[tuple]:
        """Draw every shard's blocks from each source's blocks in random order, none twice."""
        if not copies:
            return []
        order = [rng.permutation(len(c)).tolist() for c in copies]
        at, rows = [0] * len(copies), []
        for shard, quota in enumerate(deal(np.array([len(c) for c in copies]), shards, rng)):
            for s, n in enumerate(quota.tolist()):
                rows += [(*copies[s][k], shard) for k in order[s][at[s] : at[s] + n]]
                at[s] += n
        return rows

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mix: documents with their columns plus copy and shard, once for every time they are taken."""
        keyed = docs.drop("copy", "shard", "piece", "source_key")
        keyed = keyed.withColumn("source_key", source_key()) if "source" in keyed.columns else docs.drop("copy", "shard", "piece")
        return self._with_piece(keyed).join(self.plan, ["source_key", "piece"]).drop("source_key", "piece")


def mix_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mixed documents, dealt to `shards` partitions by `shard` and shuffled in each.

    A null text has no words; null is a source of its own, the last one. Repeated rows count each time. Input
    columns called copy or shard are replaced. An empty table gives an empty mix.
    """
    mixed = Mix(docs, shards, seed).apply(docs)
    return mixed.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit(seed)), "doc_id")
