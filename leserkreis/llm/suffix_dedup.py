"""Remove every long string that the texts contain more than once, by a Burrows-Wheeler search.

A string of `length` bytes that starts in two places is removed in both. All texts together are too long for one
suffix array, so the search is divided: in every window of `length` bytes, the smallest hash of its 32-byte strings
marks an anchor. Equal windows have the same anchor, and around it they share a core of a little over half their
length. Only cores that occur more than once matter. They bring equal windows into the same task.

There the places after the cores are sorted, as in a suffix array, and the search extends them backwards, breadth
first, by one preceding byte at a time (the Burrows-Wheeler column of the sorted places). Each step splits the
intervals of equal strings and keeps the common prefixes of neighbours. The step that lets prefix and extension
reach `length` together proves a repeat, and the search ends when the extension alone would do.

A core that very many places share, such as a notice in a third of all texts, is too much for one task. The intervals
of all steps are then formed by the shuffle: an interval whose extension and common prefix reach `length` together is
the set of places of one string of `length` bytes, so the places are dealt by these strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.textbatch import SubstringHashes, mix, text_slices
from leserkreis.sources.staging import Staging

LENGTH = 400
ANCHOR = 32
#: Places of one core that a task compares. The places of a more frequent core are dealt by their strings.
CROWD = 20_000
#: Places whose strings are hashed at once.
DEAL = 2_000


def _reach(length: int) -> int:
    """Bytes by which a window may stick out of its core, on both sides together."""
    return (length - ANCHOR + 1) // 2


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values, from minima that run forwards and backwards in blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _cores(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start in the buffer, and hash of the cores of all windows of a slice."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, reach = SubstringHashes(data), _reach(length)
    at = np.arange(len(data) - ANCHOR + 1)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    smallest = _sliding_min((hashes.of(at, at + ANCHOR) & ~low) | at.astype(np.uint64), length - ANCHOR + 1)
    inside = np.zeros(len(smallest), bool)  # windows within one text
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[begin : max(begin, end - length + 1)] = True
    anchors = (smallest[inside] & low).astype(np.int64)
    anchors = anchors[np.concatenate([[True], anchors[1:] != anchors[:-1]])] if len(anchors) else anchors
    owner = np.searchsorted(offsets, anchors, side="right") - 1
    earlier = anchors - reach
    starts = np.unique(np.concatenate([anchors, earlier[earlier >= offsets[owner]]]))
    text = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length - reach <= offsets[text + 1]
    starts, text = starts[whole], text[whole]
    return text, starts, hashes.of(starts, starts + length - reach)


def _find_cores(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, _, data, offsets in text_slices(batch.column(1)):
                text, starts, keys = _cores(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[low + text]), pa.array(starts - offsets[text])], names=["core", "doc_id", "start"]
                )

    return texts.mapInArrow(run, "core long, doc_id long, start long")


def _surroundings(places: DataFrame, length: int) -> DataFrame:
    """The bytes before every core, reversed, and those after it.

    Places with the same core and surroundings repeat each other. A task hands on the first two of them, which
    is enough for all others to find them, and gives the rest as covered right away (null head), so that mass
    copies don't meet in one task. Places of crowded cores are handed on by `_Dealer`.
    """
    reach = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        dealer = _Dealer(length)
        for batch in batches:
            rows, crowded = [], []
            for doc_id, text, cores in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                text, fresh = text.as_py(), 0  # start of the first string that no crowded core has handed on
                for place in cores:
                    start, end = place["start"], place["start"] + length - reach
                    head, tail = text[max(0, start - reach) : start][::-1], text[end : end + reach]
                    if len(head) + len(tail) < reach:
                        continue
                    around = hash((place["core"], head, tail))
                    seen[around] = seen.get(around, 0) + 1
                    if seen[around] > 2:
                        rows.append((hash((doc_id, start)), doc_id, start - len(head), end + len(tail), None, None))
                    elif place["crowded"]:
                        first, fresh = max(start - len(head), fresh), end + len(tail) - length + 1
                        if first < fresh:
                            crowded.append((doc_id, first, text[first : end + len(tail)]))
                    else:
                        rows.append((place["core"], doc_id, start, end, head, tail))
            for low in range(0, len(rows), 20_000):
                part = zip(*rows[low : low + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(part, _AROUND)], names=_AROUND_NAMES)
            for low in range(0, len(crowded), DEAL):
                yield from dealer.deal(crowded[low : low + DEAL])

    return places.mapInArrow(run, "core long, doc_id long, start long, end long, head binary, tail binary")


_AROUND_NAMES = ["core", "doc_id", "start", "end", "head", "tail"]
_AROUND = [pa.int64()] * 4 + [pa.binary()] * 2


class _Dealer:
    """Hands on the strings of `length` bytes around crowded cores, each under its own hash and with a null tail.

    A string that repeats within a task is covered there, and one place of it is handed on for the other tasks.
    """

    def __init__(self, length: int) -> None:
        self.length, self.repeated = length, np.zeros(0, np.uint64)

    def deal(self, places: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        """Batches for places given by doc_id, start and bytes of the core with its surroundings."""
        ids, starts, around = zip(*places)
        ids, starts, sizes = np.array(ids), np.array(starts), np.array([len(a) for a in around])
        n = sizes - self.length + 1
        first = np.cumsum(n) - n
        place = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - first[place]
        begin = (np.cumsum(sizes) - sizes)[place] + offset
        strings = SubstringHashes(np.frombuffer(b"".join(around), np.uint8)).of(begin, begin + self.length)
        different, at, which, count = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
        known = np.isin(different, self.repeated)
        self.repeated = np.union1d(self.repeated, different[count > 1])

        # The covered strings of a place overlap, so that the first and the last one give its span.
        covered = (known | (count > 1))[which]
        low = np.minimum.reduceat(np.where(covered, offset, self.length), first)
        high = np.maximum.reduceat(np.where(covered, offset, -1), first)
        hit = high >= 0
        yield self._batch(mix(ids[hit].astype(np.uint64)), ids[hit], (starts + low)[hit], (starts + high)[hit], None)
        at = at[~known]
        begin = starts[place[at]] + offset[at]
        for k in range(0, len(at), 100_000):
            part = slice(k, k + 100_000)
            yield self._batch(strings[at[part]], ids[place[at[part]]], begin[part], begin[part], b"")

    def _batch(self, key: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray, head: bytes | None) -> pa.RecordBatch:
        heads, tails = pa.array([head], pa.binary()), pa.nulls(len(ids), pa.binary())
        heads = heads.take(pa.array(np.zeros(len(ids), np.int64)))
        columns = [pa.array(key.view(np.int64)), pa.array(ids), pa.array(first), pa.array(last + self.length), heads, tails]
        return pa.RecordBatch.from_arrays(columns, names=_AROUND_NAMES)


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bytes, filled up with zeros, and their lengths."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width), np.array([len(t) for t in texts])


def _common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def extend_backwards(core: np.ndarray, head: np.ndarray, before: np.ndarray, tail: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the fewest and most bytes to extend its core backwards so that a whole window repeats.

    The places come sorted by core and tail. An interval holds the places whose extension so far is equal, in
    the order of their tails, so the longest prefix that a place shares is one with a neighbour. -1: no repeat.
    """
    n, reach = tail.shape
    least, most = np.full(n, -1), np.full(n, -1)
    rows, group = np.arange(n), core
    prefix = np.minimum(_common_prefix(tail[1:], tail[:-1]), np.minimum(after[1:], after[:-1]))
    for step in range(reach + 1):
        if step:
            # The preceding byte splits the intervals; places at the start of their text drop out.
            alive = before[rows] >= step
            byte = head[rows, step - 1]
            same = group[1:] == group[:-1]
            if not alive.all() or (same & (byte[1:] != byte[:-1])).any():
                rows, group, byte = rows[alive], group[alive], byte[alive]
                order = np.lexsort((rows, byte, group))
                rows, group, byte = rows[order], group[order], byte[order]
                new = np.concatenate([[True], (group[1:] != group[:-1]) | (byte[1:] != byte[:-1])])[: len(rows)]
                group = np.cumsum(new)
                size = np.bincount(group)[group]
                rows, group = rows[size > 1], group[size > 1]
                near = np.flatnonzero(group[1:] == group[:-1])
                a, b = rows[near], rows[near + 1]
                prefix = np.zeros(max(len(rows) - 1, 0), np.int64)
                prefix[near] = np.minimum(_common_prefix(tail[a], tail[b]), np.minimum(after[a], after[b]))
        if len(rows) < 2:
            break
        proven = (group[1:] == group[:-1]) & (prefix >= reach - step)
        hit = np.zeros(len(rows), bool)
        hit[1:] |= proven
        hit[:-1] |= proven
        hit = rows[hit]
        least[hit] = np.where(least[hit] < 0, step, least[hit])
        most[hit] = step
    return least, most


def _search(around: DataFrame, length: int) -> DataFrame:
    """Spans of the texts that repeated windows cover: doc_id, start, end."""
    reach = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema(list(zip(_AROUND_NAMES, _AROUND))))
        known = pa.compute.is_null(table["head"])
        done = table.filter(known)
        spans = [(done["doc_id"].to_numpy(), done["start"].to_numpy(), done["end"].to_numpy())]
        table = table.filter(pa.compute.invert(known))
        dealt = pa.compute.is_null(table["tail"])
        strings = table.filter(dealt)
        _, which, count = np.unique(strings["core"].to_numpy(), return_inverse=True, return_counts=True)
        again = count[which] > 1
        spans.append(tuple(strings[c].to_numpy()[again] for c in ("doc_id", "start", "end")))
        table = table.filter(pa.compute.invert(dealt)).sort_by([("core", "ascending"), ("tail", "ascending")])
        if len(table) > 1:
            head, before = _matrix(table["head"], reach)
            tail, after = _matrix(table["tail"], reach)
            least, most = extend_backwards(table["core"].to_numpy(), head, before, tail, after)
            found, start = most >= 0, table["start"].to_numpy()
            spans.append((table["doc_id"].to_numpy()[found], (start - most)[found], (start - least)[found] + length))
        columns = [np.concatenate(c) for c in zip(*spans)]
        for low in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[low : low + 100_000]) for c in columns], names=["doc_id", "start", "end"])

    return around.repartition("core").mapInArrow(run, "doc_id long, start long, end long")


def _cut(marked: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                text, kept, at, count, removed = text.as_py() or b"", hashlib.sha256(), 0, 0, 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if span["start"] > at or not count:
                        kept.update(text[at : span["start"]])
                        count, at = count + 1, span["start"]
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                kept.update(text[at:])
                rows.append((len(text), removed, count, kept.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()]))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_spans(docs: DataFrame, staging: Staging, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """doc_id, start and end (UTF-8 bytes) of strings of at least `length` bytes that also start elsewhere.

    Spans of a text may overlap; together they cover every repeated string. `length` is 64 at least. `crowd` is the
    number of places of one core that a task compares; it changes how the work is divided, never the result.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    cores = staging.keep(_find_cores(texts, length))
    often = staging.keep(cores.groupBy("core").count().where("count > 1").select("core", (F.col("count") > crowd).alias("crowded")))
    # In a fixed order, so that a task that runs again hands on the same places.
    places = cores.join(often, "core").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "core", "crowded"))).alias("cores"))
    return _search(_surroundings(texts.join(places, "doc_id"), length), length)


def cut_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """What stays of every text once all repeated strings of `length` bytes are removed, wherever they start.

    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the bytes that stay). Matches
    never cross texts. A null text counts as empty. For `crowd` see `repeated_spans`. Only doc_id and text are read; doc_id must be unique, or
    rows with the same doc_id share their spans.
    """
    staging = Staging(docs.sparkSession, "repeats")
    # A text without a doc_id goes by its hash, above all usual ids.
    key = F.coalesce(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("text"), F.lit(1 << 62)) + F.lit(1 << 62))
    texts = docs.select(F.col("doc_id").cast("long"), "text", key.alias("key"))
    spans = repeated_spans(texts.select(F.col("key").alias("doc_id"), "text"), staging, length, crowd)
    spans = staging.keep(spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return _cut(texts.join(spans, "key", "left").select("doc_id", "text", "spans"))
