"""Find texts that are equal but for white space, with compressed radix tries.

Equal texts have equal length and content hash, so these two decide which task holds a text. Each task inserts
the full byte strings into a Patricia trie whose terminal nodes keep the owner of the text. Copies are merged
once before the shuffle and once after it, so a text that fills a third of the table reaches its task as a few
rows. A trie that outgrows its memory moves its largest subtree to a scratch file and handles it afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leserkreis.sources.staging import Staging

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_OWNED = "text_bytes long, text_sha256 string, keep_chars long, keep_id long, group_size long, content binary"
Owner = tuple[int, int, int]  # code points and negated id of the row that stays, rows of the text


def better(a: Owner, b: Owner) -> Owner:
    """The owner of two lots of copies: most code points, then smallest id; the copies add up."""
    return (*max(a[:2], b[:2]), a[2] + b[2])


class _Node:
    __slots__ = ("edge", "children", "owner", "spilled")

    def __init__(self, edge: bytes, owner: Owner | None = None) -> None:
        self.edge, self.owner = edge, owner
        self.children: dict[int, _Node] = {}
        self.spilled = None


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Map from byte strings to owners with shared prefixes stored once and bounded memory."""

    def __init__(self, max_bytes: int = 128 << 20) -> None:
        self.root, self.size, self.max_bytes = _Node(b""), 0, max_bytes

    def insert(self, key: bytes, owner: Owner) -> None:
        node, at = self.root, 0
        while True:
            if node.spilled is not None:
                pickle.dump((key[at:], owner), node.spilled)
                return
            if at == len(key):
                node.owner = better(node.owner, owner) if node.owner else owner
                return
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], owner)
                self.size += len(key) - at + 200
                if self.size > self.max_bytes:
                    self._spill()
                return
            if not key.startswith(child.edge, at):
                same = _common(child.edge, key[at : at + len(child.edge)])
                fork = _Node(child.edge[:same])
                child.edge = child.edge[same:]
                fork.children[child.edge[0]] = child
                node.children[key[at]] = child = fork
            node, at = child, at + len(child.edge)

    def _spill(self) -> None:
        """Write the largest subtree that the root leads to into a scratch file, and empty it."""
        sizes = {k: sum(len(x.edge) + 200 for x in self._nodes(n)) for k, n in self.root.children.items() if not n.spilled}
        if not sizes:
            return
        subtree = self.root.children[max(sizes, key=sizes.get)]
        scratch = tempfile.TemporaryFile()
        for suffix, owner in self._walk(subtree, b""):
            pickle.dump((suffix, owner), scratch)
        subtree.children, subtree.owner, subtree.spilled = {}, None, scratch
        self.size -= max(sizes.values())

    @staticmethod
    def _nodes(node: _Node) -> Iterator[_Node]:
        stack = [node]
        while stack:
            yield (top := stack.pop())
            stack.extend(top.children.values())

    def _walk(self, node: _Node, prefix: bytes) -> Iterator[tuple[bytes, Owner]]:
        """Strings below a node, without its own edge, and their owners."""
        stack = [(node, prefix)]
        while stack:
            top, text = stack.pop()
            if top.owner is not None:
                yield text, top.owner
            stack.extend((child, text + child.edge) for child in top.children.values())
            if top.spilled is not None:
                top.spilled.seek(0)
                rest = PatriciaTrie(self.max_bytes)
                while True:
                    try:
                        rest.insert(*pickle.load(top.spilled))
                    except EOFError:
                        break
                top.spilled.close()
                for suffix, owner in rest.items():
                    yield text + suffix, owner

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        return self._walk(self.root, b"")


#: Stands for a missing doc_id in the tries.
NO_ID = (1 << 63) - 1


def _rows(trie: PatriciaTrie, content: bool) -> Iterator[pa.RecordBatch]:
    """The owners in a trie, in batches of some megabytes; with or without the texts themselves."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], names=_NAMES)

    for text, (chars, negated, count) in trie.items():
        rows.append((len(text), hashlib.sha256(text).hexdigest(), chars, -negated, count, text if content else None))
        size += len(text)
        if size > 8 << 20 or len(rows) == 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


_NAMES = ["text_bytes", "text_sha256", "keep_chars", "keep_id", "group_size", "content"]
_KINDS = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the texts of a task, white space removed; hand on one row per text."""
    trie = PatriciaTrie()
    for batch in batches:
        for doc_id, text, chars in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
            trie.insert((text.as_py() or b"").translate(None, WHITE_SPACE), (chars, -(NO_ID if doc_id is None else doc_id), 1))
        if trie.size > trie.max_bytes // 2:
            yield from _rows(trie, content=True)
            trie = PatriciaTrie()
    yield from _rows(trie, content=True)


def _merge_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the texts that share a partition of lengths and hashes; give their final owners."""
    trie = PatriciaTrie()
    for batch in batches:
        chars, ids, counts = (batch.column(k).to_pylist() for k in (2, 3, 4))
        for text, *owner in zip(batch.column(5), chars, ids, counts):
            trie.insert(text.as_py(), (owner[0], -owner[1], owner[2]))
    yield from _rows(trie, content=False)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = [(t.as_py() or b"").translate(None, WHITE_SPACE) for t in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256(t).hexdigest() for t in plain], pa.string())],
            names=["doc_id", "text_sha256"],
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row, the row that stays of all those with the same text but for white space.

    The row with the most code points stays, then the one with the smallest doc_id. A null text counts as
    empty, and all empty texts are copies of each other. Returns one row per input row: doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space). A row that is repeated with its doc_id
    counts each time. Rows without a doc_id count as if they had the largest one, and stay or go together. Only doc_id and
    text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sized = texts.select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"))
    owners = (
        sized.mapInArrow(_merge_copies, _OWNED)
        .repartition("text_bytes", "text_sha256")
        .mapInArrow(_merge_owners, _OWNED)
        .select("text_sha256", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size")
    )
    owners = Staging(docs.sparkSession, "text-owners").keep(owners)
    return (
        texts.mapInArrow(_digests, "doc_id long, text_sha256 string")
        .join(owners, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
