"""Link texts whose sets of word shingles have a Jaccard similarity of at least 0.8, and group them.

Every set is XOR-hashed into parity sketches. In a sketch a shingle changes one slot only, so the number of slots
(or bits) in which two sketches differ is at most the number of shingles that only one of the two texts has. That
number is at most a quarter of the size of either text when they are similar. By the pigeonhole principle, similar texts
then share a slot among the first `size / 4 + 1` slots of either text, in any order that all texts follow.
Texts are compared within size bands, since the slots depend on the size.

The steps: (1) slots that repeat a lot within a task come last in the order, which keeps texts apart that only
share a common passage; (2) texts meet by their slots; (3) the Hamming distance of short bit sketches drops most
pairs that are not similar; (4) the exact sets of the remaining pairs are compared. A group that shares a slot
is compared with its smallest member first. Only where its members then still lie in different components are
further pairs compared, so a group of thousands of copies needs thousands of comparisons, not millions. The members
of a common slot are spread over the tasks; only its smallest member is sent to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.llm.textbatch import mix, shingle_sets, text_slices
from leserkreis.operators.components import connected_components
from leserkreis.sources.staging import Staging

SHINGLE_WORDS = 5
#: Least bits of a sketch.
SKETCH_BITS = 1024
#: A slot that so many texts of one task share counts as common. At most `COMMON_SLOTS` of them, the most
#: frequent ones, are put last; the order changes the work only, never the result.
COMMON_IN_TASK, COMMON_SLOTS = 8, 100_000
#: Length of the bit row that tells a scan which texts to read.
ID_BITS = 1 << 24
#: Sets below this size use each shingle as a slot of its own.
SMALL_SET = 16


def _slots(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, size band and hash of every filled slot. A text near the upper end of its band uses the next one too."""
    sizes = np.diff(bounds)
    band = np.floor(np.log2(np.maximum(sizes, 1) + 0.5)).astype(np.int64)
    upper = np.flatnonzero((5 * sizes >= 4 << (band + 1)) & (sizes > 0))
    text = np.concatenate([np.arange(len(sizes)), upper])
    band = np.concatenate([band, band[upper] + 1])
    n = sizes[text]
    owner = np.repeat(np.arange(len(text)), n)
    element = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + bounds[:-1][text][owner]
    value = hashes[element]
    slots = (np.uint64(5) << band.astype(np.uint64)) // np.uint64(8)  # one for 1.6 to 3.2 shingles
    slot = ((value >> np.uint64(32)) * slots[owner]) >> np.uint64(32)
    slot = np.where(1 << band[owner] < SMALL_SET, value, slot)
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (slot[1:] != slot[:-1])
    at = np.flatnonzero(first)
    word = np.bitwise_xor.reduceat(value, at) if len(at) else value
    tag = slot[at] * np.uint64(0x9E3779B97F4A7C15) + band[owner[at]].astype(np.uint64)
    return text[owner[at]], band[owner[at]], mix(word ^ mix(tag))


def _first_slots(hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the slots by which a text can meet every similar one."""
    text, band, slot = _slots(hashes, bounds)
    late = _is_common(slot, common)
    view = text * 64 + band
    order = np.lexsort((slot, late, view))
    view = view[order]
    begins = np.flatnonzero(np.concatenate([[True], view[1:] != view[:-1]])) if len(view) else np.zeros(0, int)
    filled = np.diff(np.concatenate([begins, [len(view)]]))
    needed = np.diff(bounds)[view[begins] // 64] // 4 + 1
    rank = np.arange(len(view)) - np.repeat(begins, filled)
    keep = rank < np.repeat(needed, filled)
    # A text with so few filled slots that all of them may differ also meets others by its first shingles.
    few = np.flatnonzero(filled < needed)
    n = needed[few]
    single = np.repeat(bounds[:-1][view[begins][few] // 64], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    extra = mix(hashes[single] + np.repeat(view[begins][few] % 64, n).astype(np.uint64))
    text = np.concatenate([text[order][keep], np.repeat(view[begins][few] // 64, n)])
    slot = np.concatenate([slot[order][keep], extra])
    order = np.argsort(text, kind="stable")
    return text[order], slot[order]


def _sketches(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of bits per text, each bit telling whether an odd number of shingles fell on it; the texts' offsets.

    A sketch has a power of two of bits, at least as many as the text has shingles, so that texts that differ
    a lot are told apart at any size.
    """
    sizes = np.diff(bounds)
    bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(bits)])
    place = np.repeat(ends[:-1], sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(place, minlength=ends[-1]) & 1).astype(bool)
    return np.packbits(odd).view(np.int64), (ends // 64).astype(np.int32)


def _common_slots(docs: DataFrame) -> np.ndarray:
    """Slots that several texts of one task share, the most frequent first where they are too many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                seen.append(_slots(hashes, bounds)[2])
        slots, counts = np.unique(np.concatenate(seen) if seen else np.zeros(0, np.uint64), return_counts=True)
        often = counts >= COMMON_IN_TASK
        yield pa.RecordBatch.from_arrays([pa.array(slots[often].view(np.int64)), pa.array(counts[often])], names=["slot", "n"])

    counted = docs.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "slot").limit(COMMON_SLOTS).select("slot").toPandas()
    return np.sort(rows["slot"].to_numpy(np.int64).view(np.uint64))


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of every text's whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    """Size, hash of the whole set and bit sketch of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                sketch, width = _sketches(hashes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(np.diff(bounds)), pa.array(_set_keys(hashes, bounds)), pa.ListArray.from_arrays(width, sketch)],
                    names=["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key long, sketch array<long>")


def _is_common(slot: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(slot), bool)
    return common[np.minimum(np.searchsorted(common, slot), len(common) - 1)] == slot


def _meeting_slots(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """slot and doc_id of the slots by which texts can meet, and whether the slot is a common one.

    Of the texts of a task with the same set, only the first one has slots; the others follow it by their hash. The
    slots go straight into the shuffle: shingling the texts once more costs less than to write and read them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                new = np.diff(bounds) > 0
                for k, key in enumerate(_set_keys(hashes, bounds).tolist()):
                    new[k] &= key not in known
                    known.add(key)
                text, slot = _first_slots(hashes, bounds, common)
                slot, text = slot[new[text]], text[new[text]]
                columns = [pa.array(slot.view(np.int64)), pa.array(ids[low + text]), pa.array(_is_common(slot, common))]
                yield pa.RecordBatch.from_arrays(columns, names=["slot", "doc_id", "common"])

    return docs.mapInArrow(run, "slot long, doc_id long, common boolean")


def _meet(slots: DataFrame, staging: Staging) -> DataFrame:
    """Texts that share a slot with another one: slot, doc_id, the smallest doc_id with that slot, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = []
        for batch in batches:
            common = batch.column(2)
            spread = batch.filter(common)
            if len(spread):
                unknown = pa.nulls(len(spread), pa.int64())
                yield pa.RecordBatch.from_arrays([*spread.columns[:2], unknown, unknown], names=["slot", "doc_id", "hub", "n"])
                batch = batch.filter(pa.compute.invert(common))
            if len(batch):
                got.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if not got:
            return
        slot, doc = (np.concatenate(c) for c in zip(*got))
        order = np.lexsort((doc, slot))
        slot, doc = slot[order], doc[order]
        begins = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        count = np.diff(np.concatenate([begins, [len(slot)]]))
        hub, count = np.repeat(doc[begins], count), np.repeat(count, count)
        keep = count > 1
        columns = [slot[keep], doc[keep], hub[keep], count[keep]]
        for low in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[low : low + 100_000]) for c in columns], names=["slot", "doc_id", "hub", "n"])

    dealt = slots.repartition("slot", F.when(F.col("common"), F.col("doc_id")))
    met = staging.keep(dealt.mapInArrow(run, "slot long, doc_id long, hub long, n long"))
    spread = met.where("hub is null").select("slot", "doc_id")
    hubs = staging.keep(spread.groupBy("slot").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    # At most `COMMON_SLOTS` rows.
    return met.where("hub is not null").union(spread.join(F.broadcast(hubs), "slot"))


def _id_bits(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of every id, `ID_BITS` in all: the driver's share stays the same at any size."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    words = ids.select((place / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {ID_BITS}) % 64 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(ID_BITS // 64, np.int64)
    bits[rows["word"].to_numpy(int)] = rows["bits"]
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the texts with these ids, and of a few others that share their bits.

    The bits let the scan skip most other texts, so that no text has to be shuffled to be picked.
    """
    packed = np.packbits(_id_bits(ids))
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)).alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            for low, high, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                sets = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], sets], names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _may_link(x: str, y: str) -> F.Column:
    """What sizes and sketches allow: similar texts differ in (x + y) / 9 shingles at most.

    Sizes of similar texts are so close that one sketch has twice the other's bits at most; its halves are then
    laid over each other.
    """
    size = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    sketches = [F.col(f"{x}.sketch"), F.col(f"{y}.sketch")]
    words = F.least(*map(F.size, sketches))
    folded = [
        F.when(F.size(s) > words, F.zip_with(F.slice(s, 1, words), F.slice(s, words + 1, words), lambda p, q: p.bitwiseXOR(q))).otherwise(s)
        for s in sketches
    ]
    bits = F.zip_with(*folded, lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    distance = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    near = 5 * F.least(f"{x}.n_shingles", f"{y}.n_shingles") >= 4 * F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    return near & (9 * distance <= size)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    A-Z count as a-z, words lie between white space, and a shingle has five words (a shorter text is one
    shingle). Texts link when 100 times the shared shingles are at least 80 times all shingles of both.
    component_id is the smallest doc_id reachable by links. A null text, or one without words, has no
    shingles and no links. Only doc_id and text are read; rows with the same doc_id count as one node. Rows
    without a doc_id have no links and no component_id.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    texts = rows.where("doc_id is not null")
    unnamed = _profiles(rows.where("doc_id is null")).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    thin = staging.keep(_profiles(texts))

    # Texts with equal sets link without a comparison.
    filled = thin.where("n_shingles > 0").select("doc_id", "set_key")
    firsts = staging.keep(filled.groupBy("set_key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    equal = staging.keep(filled.join(firsts, "set_key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b"))

    met = _meet(_meeting_slots(texts, _common_slots(texts)), staging)
    pairs = met.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = pairs.join(thin.alias("x"), F.col("a") == F.col("x.doc_id")).join(thin.alias("y"), F.col("b") == F.col("y.doc_id"))
    links = staging.keep(_similar(pairs.where(_may_link("x", "y")).select("a", "b"), texts, staging).union(equal))
    groups = staging.keep(connected_components(links, staging))

    # Members of a slot that the comparison with its smallest member left apart.
    members = met.where("n > 2").select("slot", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    members = staging.keep(members.select("slot", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = members.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    split = staging.keep(members.join(staging.keep(split), "slot"))
    split = split.join(thin.drop("set_key"), "doc_id")
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.low")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    more = split.where("component != low").alias("x").join(split.alias("y"), (F.col("x.slot") == F.col("y.slot")) & apart & _may_link("x", "y"))
    late = staging.keep(_similar(more.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), texts, staging))
    if not late.isEmpty():
        groups = staging.keep(connected_components(links.union(late), staging))
    return thin.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).union(unnamed)


def _similar(pairs: DataFrame, texts: DataFrame, staging: Staging) -> DataFrame:
    """Those of the pairs whose sets are similar."""
    likely = staging.keep(pairs)
    if likely.isEmpty():
        return likely
    ids = likely.select(F.col("a").alias("doc_id")).union(likely.select("b"))
    sets = staging.keep(_shingles_of(texts, ids))
    both = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    similar = staging.keep(both.where(100 * shared >= 80 * (F.size("x") + F.size("y") - shared)).select("a", "b"))
    staging.drop(sets)
    return similar
