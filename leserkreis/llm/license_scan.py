"""Find license notices in texts, also misspelt ones.

Exact phrases are looked up as runs of whole words. Short notices may differ by a few edits: a notice split
into one piece more than the edits allowed has at least one piece intact (pigeonhole), so an exact search for
the pieces finds every candidate place, and a bounded-error regular expression checks it and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases and the license each one names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Short notices, the license each one names, and the edits allowed.
NOTICES = (
    ("released under the mit license", "mit", 3),
    ("licensed under the apache license version 2", "apache-2", 4),
    ("licensed under cc by nc", "cc-by-nc", 2),
    ("licensed under the gnu general public license version 3", "gpl-3", 5),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    ("redistribution and use in source and binary forms", "bsd", 4),
)
#: Word bytes are 0-9, a-z and everything outside ASCII; A-Z are lower-cased, the rest becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, first_word: long, end_word: long, edits: int>>"
)


class _Notice:
    def __init__(self, text: str, label: str, edits: int) -> None:
        raw = text.encode()
        self.label, self.edits, self.length = label, edits, len(raw)
        cuts = [round(k * len(raw) / (edits + 1)) for k in range(edits + 2)]
        self.pieces = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(raw) + rb"){e<=%d}(?= )" % edits)

    def search(self, text: bytes) -> list[tuple[int, int, int]]:
        """Spans of the notice in a text and their edits."""
        windows = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                windows.append((max(0, at - offset - self.edits - 1), at - offset + self.length + self.edits + 1))
                at = text.find(piece, at + 1)
        found, done = [], 0
        for low, high in sorted(windows):
            if m := self.pattern.search(text, max(low, done), min(high, len(text))):
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                done = m.end()
        return found


def _scan(text: bytes, phrases: list[tuple[bytes, str]], notices: list[_Notice]) -> tuple:
    words = text.translate(_PLAIN).split()
    text = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    place = lambda at: int(np.searchsorted(spaces, at))  # words that end before a byte
    base, spans, score = [], [], 0.0
    for phrase, label in phrases:
        at = text.find(phrase)
        while at >= 0:
            base.append((place(at), label))
            at = text.find(phrase, at + 1)
    for notice in notices:
        for low, high, edits in notice.search(text):
            spans.append({"label": notice.label, "first_word": place(low) - 1, "end_word": place(high), "edits": edits})
            score = max(score, 1 - edits / notice.length)
    starts, labels = [k for k, _ in base], {label for _, label in base}
    return (
        len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
        ",".join(sorted(labels | {s["label"] for s in spans})), 1.0 if base else score, spans,
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """License phrases and notices of every text: one row per input row.

    n_base counts the places of the exact phrases, first_word and last_word are the smallest and largest
    (words from 0, else null). base_labels and labels (with those of the notices) are sorted and joined by
    commas, empty where there are none. score is 1 for an exact phrase, else the similarity of the best
    notice, else 0. A null text counts as empty. Only doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(b" %s " % phrase.encode(), label) for phrase, label in phrases.items()]
        fuzzy = [_Notice(*n) for n in notices]
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = [_scan(t.as_py() or b"", exact, fuzzy) for t in texts]
            columns = [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(_KINDS))]
            yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


_NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int32())])
_KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_SPAN)]
