"""Draw documents so that their words come close to those of a target collection.

Words and pairs of neighbouring words are hashed to buckets. How much more often a bucket occurs in the target than in
all documents is its gain, and the mean gain of a document's features its weight. The draw takes the documents with
the highest weights after adding noise that depends on the document's id alone (Gumbel noise, which makes the draw
one of importance sampling without replacement), so it can be repeated.

A table of 256 bytes lower-cases the text and blanks what separates words; the checksum of a pair goes on from that of
its first word. Every task counts its features, and Spark adds up the counts: one number per bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leserkreis.llm.words import word_blocks, word_table
from leserkreis.sources.staging import Staging

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others this percentage is.
LEAST_WORDS, PERCENT = 20, 25
#: Everything of ASCII but letters and digits separates words.
_TABLE = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all words and pairs, for one block of a text after another."""
    last: list[int] = []
    for words in word_blocks(text, _TABLE):
        sums = list(map(crc32, words))
        before = last + sums[:-1]
        pairs = map(crc32, (b" " + word for word in words[len(words) - len(before) :]), before)
        last = sums[-1:]
        yield len(words), np.array([*sums, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often every bucket occurs in a column of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    counts.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often a bucket occurs in the target, rounded down.

    Every bucket counts once more than it occurs, so that none has the frequency zero.
    """
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel-distributed number that follows from seed and id, rounded down; a null id counts as ''."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row; a text without words has the weight 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = features = total = 0
                for n, buckets in feature_buckets(text.as_py()):
                    words, features, total = words + n, features + len(buckets), total + int(gains[buckets].sum())
                weight = total // max(features, 1)
                rows.append((words, features, weight, weight + gumbel_noise(doc_id, seed)))
            numbers = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers)], names=["doc_id", "n_words", "n_features", "weight", "score"])

    columns = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def draw_documents(docs: DataFrame, target: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row; rank is null where it is not drawn.

    Of the documents with at least 20 words, the quarter with the highest scores is drawn and numbered from 1; of
    equal scores the smaller doc_id comes first (a null one last). Null texts have no words. Repeated rows are drawn like any others. `docs` has
    doc_id and text, `target` has text; without target texts the draw prefers rare words.
    """
    scored = score_documents(docs, bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text"))), seed)
    scored = Staging(docs.sparkSession, "resample").keep(scored)
    long_enough = scored.where(F.col("n_words") >= LEAST_WORDS)
    # Scores are whole numbers between about -15,000 and 40,000, so this table and the window over it stay small.
    levels = long_enough.groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    quota = F.floor(F.sum("n").over(Window.partitionBy()) * PERCENT / 100)
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), quota.alias("quota"))
    marked = scored.join(F.broadcast(levels), "score", "left").withColumn("in_reach", (F.col("n_words") >= LEAST_WORDS) & (F.col("above") < F.col("quota")))
    within = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "weight", "n_features")
    place = F.col("above") + F.row_number().over(within)
    drawn = marked.where("in_reach").withColumn("rank", F.when(place <= F.col("quota"), place))
    others = marked.where("not coalesce(in_reach, false)").withColumn("rank", F.lit(None).cast("long"))
    return drawn.union(others).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
