"""Words of Arrow text columns as numpy arrays.

The text operators read the UTF-8 bytes of a whole Arrow column at once
instead of one Python string per document. A word is a maximal run of bytes
that are neither a space nor 0x09-0x0D; A-Z are folded to lower case and every
other byte counts as it is. Each word gets a 64-bit hash of its folded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a document longer than this is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PAD = np.uint64(0x5BF0_3635_16F2_A1C7)


class Words(NamedTuple):
    """Words of consecutive documents: first byte, end byte, document, hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    values = np.random.default_rng(20_240_117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return space, values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; different salts give independent hashes."""
    x = x + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def slice_words(data: np.ndarray, offsets: np.ndarray, first: int, last: int,
                separators: np.ndarray | None = None, breaks: np.ndarray | None = None) -> Words:
    """Words of the rows ``first`` to ``last``; ``doc`` counts from the first row.

    ``separators`` marks the byte values that end a word, if others than white space.
    ``breaks`` are bytes, counted from the first row's start, before which a word also ends.
    """
    space, values = _tables()
    space = space if separators is None else separators
    low, high = int(offsets[first]), int(offsets[last])
    part = data[low:high]
    if not len(part):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = np.zeros(len(part) + 2, bool)
    np.logical_not(space[part], out=inside[1:-1])
    cut = np.zeros(len(part) + 1, bool)
    cut[offsets[first:last + 1] - low] = True
    if breaks is not None:
        cut[breaks] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    up, down = _powers(1 << max(20, (len(part) - 1).bit_length()))
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values[part] * up[:len(part)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    doc = np.searchsorted(offsets[first:last + 1] - low, start, "right") - 1
    return Words(start + low, end + low, doc, hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with their document and first word.

    A document with fewer words gives its whole sequence as one run.
    """
    count = len(words.hash)
    doc = np.concatenate([words.doc, np.full(size, -1, words.doc.dtype)])
    hashes = np.concatenate([words.hash, np.full(size, _PAD)])
    run = np.zeros(count, np.uint64)
    for k in range(size):
        run = mix(run + np.where(doc[k:count + k] == doc[:count], hashes[k:count + k], _PAD), k + 1)
    opens = np.concatenate([[True], words.doc[1:] != words.doc[:-1]]) if count else np.zeros(0, bool)
    at = np.flatnonzero((doc[size - 1:count + size - 1] == doc[:count]) | opens)
    short = doc[at + size - 1] != doc[at]
    at = at[~short | opens[at]]
    return run[at], words.doc[at], at


def distinct_by_doc(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes in ascending order; ``doc`` is ascending."""
    hashes = hashes.copy()
    edges = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]])) if len(doc) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        hashes[a:b].sort()
    if not len(doc):
        return doc, hashes
    keep = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])])
    return doc[keep], hashes[keep]


def letters_only() -> np.ndarray:
    """Separators that leave words of letters: every ASCII byte but A-Z and a-z."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[[*range(65, 91), *range(97, 123)]] = False
    return table


class Vocabulary(NamedTuple):
    """Distinct words of the rows ``first`` to ``last`` and where they stand.

    ``codes`` holds the lower-cased code points of all distinct words one after
    the other, ``ends`` where each ends; ``word`` and ``doc`` tell for every
    token its distinct word and its row, counted from the first.
    """

    first: int
    last: int
    codes: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    doc: np.ndarray


def vocabularies(column: pa.Array, separators: np.ndarray | None = None,
                 size: int = SLICE_BYTES) -> Iterator[Vocabulary]:
    """Distinct words of a text column, about ``size`` bytes at a time, so that
    models score each distinct word once."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, size):
        parts = []
        for a, b in slices(offsets[first:last + 1]):
            words = slice_words(data, offsets, first + a, first + b, separators)
            parts.append(words._replace(doc=words.doc + a))
        start, end, doc, hashes = (np.concatenate([p[k] for p in parts]) for k in range(4))
        del parts
        _, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        text = b"\n".join([data[a:b].tobytes() for a, b in zip(start[at].tolist(), end[at].tolist())])
        # A word cut between two bytes of a character, as in invalid UTF-8, keeps its other characters.
        lowered = text.decode("utf-8", "replace").lower()
        codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
        breaks = np.flatnonzero(codes == 10)
        ends = np.append(breaks - np.arange(len(breaks)), len(codes) - len(breaks)) if len(at) else np.zeros(0, np.int64)
        yield Vocabulary(first, last, codes[codes != 10], ends, word, doc)


def sums_by_doc(doc: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum of ``values`` (one or more columns) per row; ``doc`` is ascending."""
    out = np.zeros((rows, *values.shape[1:]), np.float64)
    if len(doc):
        opens = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        out[doc[opens]] = np.add.reduceat(values, opens, axis=0)
    return out
