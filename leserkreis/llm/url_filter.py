"""Allow and block web addresses by glob rules, all rules simulated at once by bit-parallel Shift-And.

A glob is matched against the host and path of an address, such as `shop.example.org/en/1`. `*` stands for
any characters, at the start of a glob for any characters but `/`, so that it stays within the host.
Every glob takes consecutive bits of a row of 64-bit words. One step of the automaton reads one character of
every address of a batch and moves all globs of all addresses forward with a few word operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that any of the globs fits; `name` is what results show."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def domain_rule(verdict: str, host: str, path: str) -> UrlRule:
    """Rule for a host with all its subdomains and the paths that start with `path`."""
    return UrlRule(host + path, verdict, (f".{host}{path}*", f"*.{host}{path}*"))


class GlobAutomaton:
    """Shift-And masks of a list of globs over UTF-8 bytes."""

    def __init__(self, globs: list[str]) -> None:
        tokens = []  # per glob: the bytes to read, and the places at which any bytes may be skipped
        for glob in globs:
            parts = glob.encode().split(b"*")
            skips, at = [], 0
            for part in parts[:-1]:
                at += len(part)
                skips.append(at)
            tokens.append((b"".join(parts), skips))
        bits = sum(len(text) + 1 for text, _ in tokens)
        self.words = max(1, -(-bits // 64))
        self.reads = np.zeros((256, self.words), np.uint64)
        self.loops = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        low = 0
        for text, skips in tokens:
            self._set(self.start, low)
            for k, byte in enumerate(text):
                self._set(self.reads[byte], low + k + 1)
            for k in skips:
                for byte in range(256):
                    if k or byte != ord("/"):
                        self._set(self.loops[byte], low + k)
            self.ends.append(((low + len(text)) // 64, np.uint64(1 << ((low + len(text)) % 64))))
            low += len(text) + 1

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1 << (bit % 64))

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Which glob (column) fits which text (row) as a whole."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
        for k, n in enumerate(active.tolist()):
            now, read = state[:n], data[begins[:n] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.reads[read]) | (now & self.loops[read])
        fits = np.zeros((len(texts), len(self.ends)), bool)
        for g, (word, bit) in enumerate(self.ends):
            fits[order, g] = (state[:, word] & bit) != 0
        return fits


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    plain = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(plain, r"(?s)^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(plain, r"(?s)^[^/]*(.*)$", 1)


def filter_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", url: str = "url") -> DataFrame:
    """Judge every row's address: adds host, path, rule and verdict.

    Of several rules that fit, the one with the longest name wins, then the smallest name. Where none fits,
    rule is null and verdict is `default`. A null address, one without `://` and an empty one have an empty
    host and path. Columns of the input that are called like an added one are replaced; all rows stay,
    repeated ones too.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    owner = np.array([k for k, r in enumerate(ranked) for _ in r.globs], np.int64)
    automaton = GlobAutomaton([g for r in ranked for g in r.globs])

    @F.pandas_udf("int")
    def winner(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in batches:
            fits = automaton.match([f".{h}{p}".encode("utf-8", "replace") for h, p in zip(host, path)])
            first = np.where(fits.any(axis=1), owner[fits.argmax(axis=1)] if len(owner) else -1, -1)
            yield pd.Series(first, dtype="int32")

    host, path = split_url(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", winner("host", "path"))
    if not ranked:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    place = F.col("rule") + 1
    names = F.array(*[F.lit(r.name) for r in ranked])
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked])
    return judged.withColumn("verdict", F.when(place > 0, F.element_at(verdicts, F.greatest(place, F.lit(1)))).otherwise(default)) \
        .withColumn("rule", F.when(place > 0, F.element_at(names, F.greatest(place, F.lit(1)))))
