"""Word and shingle hashes of whole Arrow text columns, computed on the bytes without Python strings.

A word is a run of bytes other than the space and the ASCII controls 9 to 13, with A-Z lowered. A term is
a word without any ASCII signs. Hashes are unsigned 64-bit and depend only on the word, so that every
executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which keeps the temporary arrays small.
RUN_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_P = 0x9E3779B97F4A7C15 | 5
_P_INVERSE = pow(_P, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that all bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LETTER[65:91] = _LETTER[97:123]
#: Values of the bytes of a word or term; bytes that separate have 0.
WORDS = np.where(_SPACE, np.uint64(0), _LETTER)
TERMS = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], np.uint64(0), _LETTER)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {"up": _powers(_P, 1), "down": _powers(_P_INVERSE, 1)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES["up"]) < n:
        size = max(n, RUN_BYTES + RUN_BYTES // 4)
        _TABLES["up"], _TABLES["down"] = _powers(_P, size), _powers(_P_INVERSE, size)
    return _TABLES["up"], _TABLES["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its values; nulls count as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 * RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text, so that what is made from them stays small."""
    for batch in batches:
        _, at = text_buffers(batch.column(column))
        first = 0
        while first < len(batch):
            last = min(max(int(np.searchsorted(at, at[first] + size, side="right")) - 1, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # the worker lives on and shares its machine with others


def runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of values whose texts together hold about RUN_BYTES; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts between ``offsets``: hashes of all words, each word's start byte, and per text the
    index of its first word (n + 1 values)."""
    low, high = int(offsets[0]), int(offsets[-1])
    data = raw[low:high]
    ends = offsets - low
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    values = table[data]
    inside = values != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    start[firsts] |= inside[firsts]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    up, down = _tables(len(data))
    hashes = np.add.reduceat(values * up[: len(data)], starts) * down[starts]
    return mix(hashes), starts + low, np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their bounds by text.

    A text of fewer words gives one hash of its whole sequence; a text without words gives none.
    """
    n = len(words)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    full = np.maximum(counts - size + 1, 0)
    sizes = full.copy()
    sizes[short] = 1
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(out_bounds[-1], np.uint64)
    if n >= size:
        rolled = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            rolled = mix(rolled + np.uint64(k + 1)) + words[k : n - size + 1 + k]
        at = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(full)[:-1]]), full) + np.arange(full.sum())
        to = np.repeat(out_bounds[:-1] - np.concatenate([[0], np.cumsum(full)[:-1]]), full) + np.arange(full.sum())
        out[to] = mix(rolled[at])
    for i in short:
        h = np.zeros(1, np.uint64)
        for w in words[bounds[i] : bounds[i + 1]]:
            h = mix(h + np.uint64(101)) + w
        out[out_bounds[i]] = mix(h + np.uint64(counts[i]))[0]
    return out, out_bounds
