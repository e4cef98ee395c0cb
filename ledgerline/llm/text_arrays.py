"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow batches with numpy.

A word is a maximal run of bytes other than space and tab to carriage return, with A-Z lower-cased.
Hashes depend on the words alone, so any two tasks agree on them.  Texts are taken in slices of a few
megabytes, whole documents each; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


@dataclass
class Words:
    """Word hashes of consecutive documents; document ``d`` has ``hashes[bounds[d]:bounds[d + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``size`` bytes, one row at least."""
    ends = text_bytes(batch.column(column))[1][1:]
    first = 0
    while first < batch.num_rows:
        begun = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begun + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of the maximal runs of ``inside``, none of which crosses from one text to the next."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def run_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, whatever its place."""
    up, down = POWERS.upto(len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[raw] * up)))
    return mix((total[ends] - total[starts]) * down[starts])


def words(texts: pa.Array) -> Words:
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    raw = LOWER[raw]
    starts, ends = runs(~_SPACE[raw], offsets)
    return Words(run_hashes(raw, starts, ends), np.searchsorted(starts, offsets))


def shingles(found: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``width`` words, repeats included.

    A document with fewer words has its whole sequence as one shingle, one without words has none.
    """
    counts = found.counts
    docs = np.arange(len(counts))
    n = len(found.hashes)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs, owners = [], []
    if n >= width:
        left = np.repeat(found.bounds[1:], counts) - np.arange(n)
        at = np.flatnonzero(left >= width)
        runs.append(_combined(found.hashes, at, width))
        owners.append(np.repeat(docs, np.maximum(counts - width + 1, 0)))
    for short in range(1, width):
        few = np.flatnonzero(counts == short)
        if len(few):
            runs.append(_combined(found.hashes, found.bounds[few], short))
            owners.append(few)
    hashes, owners = np.concatenate(runs), np.concatenate(owners)
    return hashes, owners


def _combined(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    out = np.full(len(at), width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[at + k]
    return mix(out)


def shingle_sets(found: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, without repeats, ordered by document and hash."""
    hashes, owners = shingles(found, width)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]
