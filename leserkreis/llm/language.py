"""Tell the language of texts, also where it changes within a text.

The model is a table of scores per language and byte trigram. A word's score is the sum over its trigrams. The
script of a word, read from its bytes, narrows the languages that it may have. A Viterbi search over the words
of a text finds the sequence of languages with the best total, where each change costs a penalty; runs of one
language are the spans. All texts of a batch go through the search together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.textbatch import LOWER, text_slices, word_spans

UNKNOWN = "und"
#: Labelled texts that the model learns from, about; they are chosen by a hash of doc_id.
TRAINING_TEXTS = 20_000
CHANGE_PENALTY = 15.0
_BUCKETS = 1 << 16
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True
#: Script by first byte of a UTF-8 character: Latin 1, Greek 2, Cyrillic 3, Hebrew and Arabic 4, South Asian 5,
#: East Asian 6, all others 7. Continuation bytes count as 0.
_SCRIPT = np.zeros(256, np.uint8)
for _low, _high, _kind in ((97, 123, 1), (0xC3, 0xCA, 1), (0xCD, 0xD0, 2), (0xD0, 0xD5, 3), (0xD6, 0xDC, 4), (0xE0, 0xE1, 5), (0xE3, 0xEE, 6)):
    _SCRIPT[_low:_high] = _kind
_SCRIPT[[*range(0xCA, 0xCD), *range(0xDC, 0xE0), 0xE1, 0xE2, *range(0xEE, 0xF8)]] = 7
_LETTER = re.compile(r"[^\W\d_]")


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table position of the trigram around every byte, starts, text offsets and scripts of the words."""
    data = LOWER[data]
    starts, _, bounds = word_spans(data, offsets, _LETTERS)
    plain = np.where(_LETTERS[data], data, 32).astype(np.uint32)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = plain[:-1], plain[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders] = after[borders - 1] = 32
    places = ((before * 31 + plain) * 2654435761 + after * 40503 & 0xFFFFFFFF) >> 16
    scripts = np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, np.uint8)
    return places, starts, bounds, scripts


@dataclass
class LanguageModel:
    """Scores per language and trigram, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of every word by language, and the texts' offsets in the words."""
        places, starts, bounds, scripts = _trigrams(data, offsets)
        if not len(starts) or not self.languages:
            return np.zeros((len(starts), len(self.languages)), np.float32), bounds
        plain = _LETTERS[data | np.where((data >= 65) & (data < 91), 32, 0).astype(np.uint8)]
        words = np.stack([np.add.reduceat(row[places] * plain, starts) for row in self.scores], axis=1)
        fits = self.scripts[:, scripts].T
        return np.where(fits | ~fits.any(axis=1, keepdims=True), words, -100.0).astype(np.float32), bounds


def learn_languages(docs: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the rows with a text and a lang, or from about `texts` of them, chosen by a hash.

    The driver receives one count per language and trigram bucket, whatever the size of the table.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string"), "text")
    count = labelled.count()
    if count > texts:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * texts / count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for low, high, data, offsets in text_slices(batch.column(1)):
                places, _, bounds, scripts = _trigrams(data, offsets)
                letters = _LETTERS[LOWER[data]]
                for lang in set(langs[low:high]):
                    mine = langs[low:high] == lang
                    at = np.repeat(mine, np.diff(offsets)) & letters
                    total = counts.setdefault(lang, np.zeros(_BUCKETS + 8, np.int64))
                    total += np.bincount(places[at], minlength=_BUCKETS + 8)
                    total[_BUCKETS:] += np.bincount(scripts[np.repeat(mine, np.diff(bounds))], minlength=8)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["lang", "place", "n"])

    rows = labelled.select("lang", "text").mapInArrow(run, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((len(languages), _BUCKETS + 8))
    counts[rows["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(int), rows["place"].to_numpy(int)] = rows["n"]
    grams, scripts = counts[:, :_BUCKETS] + 0.5, counts[:, _BUCKETS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    scores -= scores.max(axis=0) if len(languages) else 0
    return LanguageModel(languages, np.maximum(scores, -8).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=1, keepdims=True).clip(1))


def best_languages(words: np.ndarray, bounds: np.ndarray, penalty: float = CHANGE_PENALTY) -> np.ndarray:
    """Language of every word, so that each text's sum of scores less penalties is largest.

    The texts advance together, longest first, one word a step.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left").tolist()
    total = np.zeros((len(lengths), words.shape[1]), np.float32)
    number = np.min_scalar_type(words.shape[1])
    origin = np.zeros(words.shape, number)  # language of the word before, for each language of this one
    own = np.arange(words.shape[1], dtype=number)
    for step, n in enumerate(active):
        at, now = first[:n] + step, total[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - penalty
        stay = now >= change
        origin[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, change) + words[at]
    chosen = np.zeros(len(words), number)
    state = total.argmax(axis=1).astype(number)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        chosen[at] = state[:n]
        state[:n] = origin[at, state[:n]]
    return chosen


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row's text: doc_id, lang_pred, score, spans.

    lang_pred has most letters' bytes of the text; its share is the score. spans are the runs of words of one
    language in order: lang, first_word (words are runs of letters, from 0) and n_words. A null text, one
    without letters, and any text where the model knows no language is `und` with score 0 and no spans. Only
    doc_id and text are read.
    """
    kinds = [pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sizes, counts = [np.zeros((0, len(model.languages)), np.float32)], [], []
            for _, _, data, offsets in text_slices(batch.column(1)):
                words, bounds = model.word_scores(data, offsets)
                starts, ends, _ = word_spans(LOWER[data], offsets, _LETTERS)
                scores.append(words)
                sizes.append(ends - starts)
                counts.append(np.diff(bounds))
            bounds = np.concatenate([[0], *counts]).cumsum()
            chosen = best_languages(np.concatenate(scores), bounds) if model.languages else np.zeros(bounds[-1], np.int8)
            sizes = np.concatenate(sizes) if sizes else np.zeros(0, int)
            rows = []
            for low, high, text in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column(1)):
                if low == high or not model.languages or not _LETTER.search(text.as_py()) or not any(map(str.isalpha, text.as_py())):
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                mine = chosen[low:high]
                weight = np.bincount(mine, sizes[low:high], len(model.languages))
                turns = [0, *(np.flatnonzero(mine[1:] != mine[:-1]) + 1).tolist(), high - low]
                spans = [{"lang": model.languages[mine[a]], "first_word": a, "n_words": b - a} for a, b in zip(turns, turns[1:])]
                rows.append((model.languages[int(weight.argmax())], float(weight.max() / weight.sum()), spans))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "lang_pred", "score", "spans"])

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
