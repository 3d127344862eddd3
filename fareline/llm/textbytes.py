"""Vectorised byte-level text hashing for Arrow batches.

The functions work on the concatenated UTF-8 bytes of several texts. A
polynomial prefix hash modulo 2**64 gives the hash of any substring from two
look-ups, so hashing every word or every k-byte window costs a few passes over
the bytes, whatever k is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Bytes of text handled at once: small enough for the arrays to stay in cache.
BLOCK_BYTES = 1 << 20


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to exponent ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES)
        for slot, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (one-to-one)."""
    out = values ^ (values >> np.uint64(33))
    out = out * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(33))


class TextBlock:
    """Texts ``first`` to ``last`` of a batch: their bytes and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def prefix(self) -> np.ndarray:
        if self._prefix is None:
            powers, _ = _power_tables(len(self.data))
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers[:len(self.data)], out=self._prefix[1:])
        return self._prefix

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings ``[start, end)``."""
        _, inverse = _power_tables(len(self.data))
        raw = (self.prefix[ends] - self.prefix[starts]) * inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hashes of every ``width``-byte substring, by start position."""
        n = len(self.data) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        _, inverse = _power_tables(len(self.data))
        return mix((self.prefix[width:] - self.prefix[:n]) * inverse[:n] + np.uint64(width))


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its ``n + 1`` offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or
                                  pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32,
                           count=column.offset + len(column) + 1)[column.offset:].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(column: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column into blocks of whole texts of about ``block_bytes`` (one long text may exceed it)."""
    data, offsets = column_bytes(column)
    first, total = 0, len(offsets) - 1
    while first < total:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), total)
        yield TextBlock(data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first], first)
        first = last


def word_spans(block: TextBlock, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number (within the block) of each maximal run of word bytes.

    ``is_word`` says for each byte value whether it belongs to a word. Runs never
    cross from one text into the next.
    """
    flags = np.zeros(len(block.data) + 2, np.int8)
    flags[1:-1] = is_word[block.data]
    change = np.diff(flags)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(block.data))]
    inner = np.unique(inner)
    cut = inner[(flags[inner] == 1) & (flags[inner + 1] == 1)]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    owner = np.searchsorted(block.offsets, starts, side="right") - 1
    return starts, ends, owner


def lower_ascii(block: TextBlock) -> TextBlock:
    """The same texts with A-Z in lower case; other characters stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return TextBlock(table[block.data], block.offsets, block.first)
