"""Words of single texts as bytes, for operators that hash words or runs of words one by one."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def word_table(separators: bytes) -> bytes:
    """A table for `bytes.translate` that lower-cases A-Z and turns every separator into a space."""
    table = bytearray(range(256)).lower()
    for byte in separators:
        table[byte] = 32
    return bytes(table)


def word_blocks(text: str | None, table: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in lists of about `block_bytes` each, so that a very long text needs little memory.

    A null text has no words.
    """
    data = (text or "").encode().translate(table)
    low = 0
    while low < len(data):
        high = data.find(b" ", low + block_bytes)
        high = len(data) if high < 0 else high
        if words := data[low:high].split():
            yield words
        low = high
