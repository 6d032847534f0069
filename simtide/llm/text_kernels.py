"""NumPy kernels over blocks of document texts, used inside Arrow-batched tasks.

A block is the concatenated UTF-8 bytes of some documents with their offsets.
Blocks are half a megabyte, and the arrays made of one many times that, so a task's memory does not depend on how many rows
an Arrow batch holds; only a single longer document makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, stop, data, offsets)``; document ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``.

    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), len(texts))
        yield first, stop, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]
        first = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer, so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)
        self.inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            base = np.full(size, _BASE)
            inverse = np.full(size, self.inverse)
            base[0] = inverse[0] = 1
            self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return self.up[:n], self.down[:n]


def prefix_hashes(data: np.ndarray, powers: Powers, keys: np.ndarray = BYTE_KEYS) -> np.ndarray:
    """``h`` with ``h[i]`` the polynomial hash of ``data[:i]``; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(keys[data] * powers.to(len(data))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for every span, equal for equal bytes."""
    down = powers.to(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * down[starts])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of the words: runs without space, tab or line breaks."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a document's start also ends the word before it
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


_SHINGLE_KEYS = mix(np.arange(101, 117, dtype=np.uint64) * _BASE) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int, powers: Powers) -> Iterator[np.ndarray]:
    """Per document, the sorted distinct hashes of its ``width``-word shingles, lower-cased.

    A document with fewer words has its whole word sequence as one shingle; one
    without words has an empty set.
    """
    data = lower_ascii(data)
    starts, ends, owner = words(data, offsets)
    hashes = span_hashes(prefix_hashes(data, powers), starts, ends, powers)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    total = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        total += hashes[i : i + len(total)] * _SHINGLE_KEYS[i]
    total = mix(total)
    for i in range(len(offsets) - 1):
        a, b = bounds[i], bounds[i + 1]
        if b - a >= width:
            yield np.unique(total[a : b - width + 1])
        elif b > a:
            parts = np.append(hashes[a:b], np.uint64(b - a)) * np.append(_SHINGLE_KEYS[: b - a], _SHINGLE_KEYS[15])
            yield mix(parts.sum(keepdims=True, dtype=np.uint64))
        else:
            yield np.empty(0, np.uint64)
