"""Words of Arrow text batches as spans of one clean byte string.

Operators that hash or return runs of words need the words of a text next to each
other, with one space between two of them, whatever stood there before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from estatelake.llm.words import Words


class WordSpans:
    """The words of several texts after ``table`` has replaced each byte.

    ``table`` maps a byte to the one that words keep, or to a space where a word ends.
    ``data`` holds the words of a text with one space after each; word i is
    ``data[begin[i]:end[i]]``, and ``text[i]`` is the number of its text.
    """

    def __init__(self, raw: np.ndarray, begins: np.ndarray, table: np.ndarray):
        self.words = Words(table[raw], begins)
        clean, begin, end = self.words.raw, self.words.begin, self.words.end
        kept = clean != 32
        kept[end[end < len(clean)]] = True
        at = np.cumsum(kept)
        self.data = clean[kept]
        self.begin = at[begin] - 1
        self.end = at[end - 1]
        self.first = self.words.first
        self.text = np.repeat(np.arange(len(begins) - 1), np.diff(self.first))

    def runs(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, text) of each run of ``size`` words of one text.

        With ``short``, a text with fewer words but at least one has its whole sequence as its only run.
        """
        n = np.diff(self.first)
        runs = np.where(n >= size, n - size + 1, np.minimum(n, 1) if short else 0)
        ends = np.cumsum(runs)
        at = np.repeat(self.first[:-1] - (ends - runs), runs) + np.arange(ends[-1] if len(ends) else 0)
        text = np.repeat(np.arange(len(n)), runs)
        last = np.minimum(at + size, self.first[1:][text]) - 1
        return self.begin[at], self.end[last], text


def byte_table(word_bytes: str, lower: bool = True) -> np.ndarray:
    """A table for WordSpans: ASCII characters of ``word_bytes`` and all bytes beyond ASCII belong to words."""
    table = np.where(np.arange(256) > 127, np.arange(256), 32).astype(np.uint8)
    known = np.frombuffer(word_bytes.encode("ascii"), np.uint8)
    table[known] = known
    if lower:
        table[65:91] = np.where(table[65:91] == 32, 32, table[65:91] + 32)
    return table


def positions(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte positions of several spans laid end to end, and where each span ends among them."""
    ends = np.cumsum(size)
    return np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0), ends


def strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Spans of UTF-8 bytes as an Arrow string column."""
    at, ends = positions(begin, end - begin)
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])]).cast(pa.string())
