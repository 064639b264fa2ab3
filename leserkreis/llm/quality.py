"""Score the quality of texts with two classifiers that teach each other (co-training).

One classifier sees the content of a text, as frequencies of byte trigrams, the other one the page's metadata: its source and
language, length, lines, words, and shares of capitals, digits and punctuation. Both start from a sample of labelled
texts. In each round, either one labels all other texts that it is sure about, and the other one learns from them too:
the tasks sum up how each text would change the classifier, and only these sums leave them. In the end both are calibrated
on labelled texts that neither has learnt from, and their log-odds are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.textbatch import NOT_SPACE, SubstringHashes, text_slices, word_spans

#: Bound of the sample of labelled texts that the classifiers start from, about.
LABELLED = 4000
ROUNDS, SURE = 3, 0.97
_TRIGRAMS = 256
#: Kinds of bytes: others 0, lower case 1, capitals 2, digits 3, spaces 4, line ends 5, sentence marks 6, outside ASCII 7.
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10,), b".,;:?'-", range(128, 256)), 1):
    _KIND[list(_bytes)] = _kind
#: Columns of the documents that describe the page, if they are there, and the places that their values are hashed to.
PAGE_COLUMNS, _PLACES = ("source", "lang"), 32
_METADATA = 12 + _PLACES


def views(data: np.ndarray, offsets: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Content features, then metadata features, of the texts of a slice; `page` has the places of their column values."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    text = np.repeat(np.arange(n), sizes)
    grams = np.zeros(len(data), np.int64)
    if len(data) > 2:
        x = data.astype(np.uint32)
        grams[1:-1] = ((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) * 2654435761 & 0xFFFFFFFF) >> 24
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        grams[borders] = grams[borders - 1] = 0  # no trigram across texts
    content = np.sqrt(np.bincount(text * _TRIGRAMS + grams, minlength=n * _TRIGRAMS).reshape(n, -1) / np.maximum(sizes, 1)[:, None])
    kinds = np.bincount(text * 8 + _KIND[data], minlength=n * 8).reshape(n, 8) / np.maximum(sizes, 1)[:, None]
    starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
    words, count = SubstringHashes(data).of(starts, ends), np.diff(bounds)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], float)
    more = [np.log1p(sizes) / 10, np.log1p(count) / 10, sizes / np.maximum(count, 1) / 20, distinct / np.maximum(count, 1)]
    values = np.zeros((n, _PLACES))
    values[np.arange(n)[:, None], page] = 0.5
    return np.concatenate([content, kinds, np.stack(more, axis=1), values], axis=1).astype(np.float32)


def split(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The content and the metadata features."""
    return x[:, :_TRIGRAMS], x[:, _TRIGRAMS:]


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def next_weights(x: np.ndarray, y: np.ndarray, weights: np.ndarray, lesson: np.ndarray | float = 0.0, penalty: float = 0.1) -> np.ndarray:
    """One Newton step of a logistic regression, the constant last; `lesson` is the gradient of further texts."""
    x = np.append(x, np.ones((len(x), 1)), axis=1).astype(float)
    p = chance(x @ weights)
    curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(np.full(x.shape[1], penalty))
    return weights + np.linalg.solve(curve, x.T @ (y - p) + lesson - penalty * weights)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last."""
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        weights = next_weights(x, y, weights)
    return weights


@dataclass
class QualityModel:
    """Coefficients of the content and the metadata classifier, and each one's calibration."""

    content: np.ndarray
    metadata: np.ndarray
    calibration: list[np.ndarray]

    @staticmethod
    def odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return x @ weights[:-1] + weights[-1]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, by view and combined."""
        odds = [c[0] * self.odds(part, w) + c[1] for part, w, c in zip(split(x), (self.content, self.metadata), self.calibration)]
        return chance(np.array([*odds, (odds[0] + odds[1]) / 2]))


def _pages(docs: DataFrame, first: str) -> DataFrame:
    """A column, the text, and the hashed values of the page's columns."""
    places = [F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(_PLACES)) for c in PAGE_COLUMNS if c in docs.columns]
    return docs.select(F.col(first).cast("long"), "text", F.array(*(places or [F.lit(0).cast("long")])).alias("page"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """First column and features of the rows of `_pages`, slice by slice."""
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            page = batch.column(2)[low:high].flatten().to_numpy().reshape(high - low, -1)
            yield batch.column(0)[low:high], views(data, offsets, page)


def _featured(docs: DataFrame, label: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, x in _slices(batches):
            bounds = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays([labels, pa.ListArray.from_arrays(bounds, x.ravel())], names=["label", "x"])

    return _pages(docs, label).mapInArrow(run, "label long, x array<float>")


def lessons(docs: DataFrame, weights: list[np.ndarray], sure: float) -> tuple[list[np.ndarray], list[int]]:
    """What each classifier would learn from the texts that the other one is sure about: summed gradients and texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(w) + 1) for w in weights]  # the last one counts the texts
        for _, x in _slices(batches):
            odds = [QualityModel.odds(part, w) for part, w in zip(split(x), weights)]
            for mine, part, own, other in zip(sums, split(x), odds, odds[::-1]):
                taught = np.abs(chance(other) - 0.5) >= sure - 0.5
                wrong = (other[taught] > 0) - chance(own[taught])
                mine += [*(wrong @ part[taught]), wrong.sum(), taught.sum()]
        for view, values in enumerate(sums):
            yield pa.RecordBatch.from_arrays([pa.array([view] * len(values)), pa.array(np.arange(len(values))), pa.array(values)], names=["view", "place", "value"])

    told = _pages(docs, "doc_id").mapInArrow(run, "view long, place long, value double")
    rows = told.groupBy("view", "place").agg(F.sum("value").alias("value")).toPandas()
    sums = [np.zeros(len(w) + 1) for w in weights]
    for view, place, value in rows.itertuples(index=False):
        sums[view][place] = value
    return [s[:-1] for s in sums], [int(s[-1]) for s in sums]


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About `most` rows, chosen by a hash of doc_id; all if there are fewer."""
    count = rows.count()
    return rows if count <= most else rows.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < int((1 << 20) * most / count))


def co_train(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Learn from a sample of `labels` (doc_id, quality 0 or 1) and from all other `docs`.

    However many texts the classifiers label for each other, together they weigh at most as much as the labelled ones.
    """
    labels = _sampled(labels.where("quality is not null").select("doc_id", "quality"), LABELLED)
    known = _featured(docs.drop("quality").join(F.broadcast(labels), "doc_id"), "quality").toPandas()
    if not len(known):
        return QualityModel(np.zeros(_TRIGRAMS + 1), np.zeros(_METADATA + 1), [np.zeros(2)] * 2)
    x, y = np.stack(known["x"]), known["label"].to_numpy(float)
    order = np.random.default_rng(5).permutation(len(y))
    test, train = order[: len(y) // 4], order[len(y) // 4 :]
    weights = [fit_logistic(part, y[train]) for part in split(x[train])]
    others = docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_anti")
    for _ in range(rounds):
        gradients, taught = lessons(others, weights, sure)
        shares = [min(1.0, len(train) / max(n, 1)) for n in taught]
        weights = [next_weights(part, y[train], w, g * s) for part, w, g, s in zip(split(x[train]), weights, gradients, shares)]
    check = test if len(test) else train
    calibration = [fit_logistic(QualityModel.odds(part, w)[:, None], y[check]) for part, w in zip(split(x[check]), weights)]
    return QualityModel(*weights, calibration)


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """doc_id, content_score, metadata_score, quality_score (0 to 1) and kept of every row.

    kept tells whether quality_score is `least` or more. A null text counts as empty and is scored by its
    metadata like any other. A model without labels scores all texts 0.5. Repeated rows come out repeated. Read are
    doc_id, text and, where `docs` has them, the columns `PAGE_COLUMNS`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _slices(batches):
            scores = model.score(x)
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, scores), pa.array(scores[2] >= least)],
                names=["doc_id", "content_score", "metadata_score", "quality_score", "kept"],
            )

    schema = "doc_id long, content_score double, metadata_score double, quality_score double, kept boolean"
    return _pages(docs, "doc_id").mapInArrow(run, schema)
