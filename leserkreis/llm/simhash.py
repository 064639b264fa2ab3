"""Group texts whose SimHash fingerprints differ in at most three of 64 bits.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit segments. Where two fingerprints
differ in a bit, one of these counts changes by one at most, so the Manhattan distance of the counts never exceeds the
number of differing bits. Fingerprints that differ in three bits at most therefore have a half (16 segments) in
which their counts lie at a distance of one at most: they are in the same cell of that half's grid, or in cells
that are neighbours along one axis.

Every distinct fingerprint goes to its own cell of each half and to the next higher cell along every axis. Any two
that lie close enough meet in a cell, where their bits are compared. Of a cell only the links that hold its groups
together are kept, so a cell with many copies of a text gives as many links as it has members, not as many as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.words import WHITE_SPACE, word_blocks, word_table
from leserkreis.operators.components import connected_components
from leserkreis.sources.staging import Staging

SHINGLE_WORDS, SEED = 3, 42
#: Most bits in which linked fingerprints differ. The grid join relies on two halves and this distance.
MOST_BITS = 3
#: Cells up to this size are compared all at once, larger ones member by member.
SMALL_CELL = 16
_TABLE = word_table(WHITE_SPACE)


def shingle_blocks(text: str | None, size: int = SHINGLE_WORDS) -> Iterator[list[bytes]]:
    """Runs of `size` words joined by spaces, repeats included; all words as one where a text has fewer."""
    tail, found = [], False
    for words in word_blocks(text, _TABLE):
        words = tail + words
        if len(words) >= size:
            found = True
            yield list(map(b" ".join, zip(*(words[k:] for k in range(size)))))
        tail = words[1 - size :]
    if tail and not found:
        yield [b" ".join(tail)]


def fingerprint(text: str | None) -> int:
    """64 bits, each set where more than half of the text's shingle hashes have it; 0 for a text without words."""
    ones, n = np.zeros(64, np.int64), 0
    for shingles in shingle_blocks(text):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(shingles)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of its text as a (signed) number, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "mark"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, mark long")


def _cells(marks: DataFrame) -> DataFrame:
    """Every fingerprint with its cells: its own in each half, and the next one along every axis.

    A cell is the packed counts of a half, two bits each, with the half's number above them.
    """
    halves = [F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("mark", 32)]
    counts = [half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555)) + F.lit(k << 32) for k, half in enumerate(halves)]
    own = marks.select("mark", F.explode(F.array(*counts)).alias("cell"))
    steps = [F.when(F.shiftright("cell", 2 * k).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << 2 * k)) for k in range(16)]
    return own.select("mark", F.explode(F.array_compact(F.array("cell", *steps))).alias("cell"))


def _holding_links(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints that keep all of them connected that any links connect."""
    left, waiting, ends = marks, [], ([], [])
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        near = np.bitwise_count(left ^ at) <= MOST_BITS
        if near.any():
            found = left[near]
            ends[0].append(np.full(len(found), at))
            ends[1].append(found)
            waiting.extend(found)
            left = left[~near]
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in ends)


def _links_of(cell: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole cells, whose rows stand together."""
    begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.append(begins, len(cell)))
    small = np.repeat((sizes > 1) & (sizes <= SMALL_CELL), sizes)
    near_cell, near_mark = cell[small], mark[small]
    sides = ([], [])
    for step in range(1, min(SMALL_CELL, len(near_cell))):
        a, b = near_mark[:-step], near_mark[step:]
        close = (near_cell[:-step] == near_cell[step:]) & (np.bitwise_count(a ^ b) <= MOST_BITS)
        sides[0].append(a[close])
        sides[1].append(b[close])
    for k in np.flatnonzero(sizes > SMALL_CELL):
        for side, found in zip(sides, _holding_links(mark[begins[k] : begins[k] + sizes[k]])):
            side.append(found)
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in sides)


def _close_marks(marks: DataFrame) -> DataFrame:
    """Links a and b between distinct fingerprints that differ in `MOST_BITS` bits at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, mark = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column("cell").to_numpy()])
            mark = np.concatenate([mark, batch.column("mark").to_numpy()])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if whole:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links_of(cell[:whole], mark[:whole])], names=["a", "b"])
                cell, mark = cell[whole:], mark[whole:]
        if len(cell):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links_of(cell, mark)], names=["a", "b"])

    return _cells(marks).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    A-Z count as a-z, words lie between white space, and a shingle has three words. Two rows link when their
    fingerprints differ in three bits at most; component_id is the smallest doc_id reachable by links. Null texts and
    texts without words have the fingerprint zero and link with each other like any others. Repeated rows come out
    repeated. Rows without a doc_id take part in the links, and a group of only such rows has no component_id.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    printed = staging.keep(fingerprints(docs))
    firsts = staging.keep(printed.groupBy("mark").agg(F.min("doc_id").alias("first")))
    groups = connected_components(staging.keep(_close_marks(firsts.select("mark"))), staging)
    joined = firsts.join(groups, F.col("mark") == F.col("node"), "left").select("mark", "first", F.coalesce("component", "mark").alias("component"))
    joined = staging.keep(joined)
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    by_mark = staging.keep(joined.join(lowest, "component").select("mark", "component_id"))
    return printed.join(by_mark, "mark").select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")
