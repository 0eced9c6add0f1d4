"""Vectorised words and shingles of Arrow text batches.

Tasks hand over whole texts; numpy finds the words and hashes them without a
Python loop over words.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.  Hashes have 64 bits and are
the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 512
_PLACE = mix(np.arange(101, 165, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each part holds about ``limit`` bytes of text or one text.

    Yields the rows, the bytes of all texts and where each text begins in them
    (one more entry than rows).  A null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        begins = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(begins, begins[row] + limit, side="right")) - 1)
            stop = min(stop, batch.num_rows)
            yield (batch.slice(row, stop - row), raw[begins[row]:begins[stop]],
                   begins[row:stop + 1] - begins[row])
            row = stop


class Words:
    """The words of several texts laid end to end.

    ``begin`` and ``end`` are byte positions of each word; the words of text i
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, raw: np.ndarray, begins: np.ndarray):
        self.raw = raw
        inside = ~_SPACE[raw]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = begins[:-1][begins[:-1] < len(raw)]
        opens[edges] |= inside[edges]
        edges = begins[1:][begins[1:] > 0] - 1
        closes[edges] |= inside[edges]
        self.begin = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, begins)
        self._inside = inside

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        raw = np.concatenate([_LOWER[self.raw] if lower else self.raw, np.zeros(8, dtype=np.uint8)])
        eights = np.lib.stride_tricks.sliding_window_view(raw, 8)
        size = self.end - self.begin
        out = (eights[self.begin].view("<u8")[:, 0] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _PLACE[0]
        at = np.flatnonzero(size > 8)
        for step in range(8, _LONG_WORD, 8):
            if not len(at):
                break
            part = eights[self.begin[at] + step].view("<u8")[:, 0] & _KEEP[np.minimum(size[at] - step, 8)]
            out[at] = mix(out[at]) + part * _PLACE[1]
            at = at[size[at] > step + 8]
        for i in at:
            digest = hashlib.blake2b(raw[self.begin[i]:self.end[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, dtype="<u8")[0]
        return mix(out)

    def shingles(self, size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``size`` words inside one text, and where each text's begin.

        A text with fewer words, but at least one, has its whole sequence as
        its only shingle.
        """
        hashes = self.hashes(lower)
        counts = np.diff(self.first)
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(self.first[:-1] - first[:-1], n) + np.arange(first[-1])
        padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
        total = np.zeros(len(at), dtype=np.uint64)
        left = np.repeat(self.first[1:], n) - at
        short = bool((counts < size).any())
        for k in range(size):
            part = padded[at + k] * _PLACE[k % 64]
            total += np.where(left > k, part, np.uint64(0)) if short else part
        return mix(total + np.minimum(left, size).astype(np.uint64)), first
