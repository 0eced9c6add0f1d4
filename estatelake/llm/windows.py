"""Where to look for repeated windows of bytes or words.

All windows of a text are too many to shuffle.  Each window is represented by its
anchor, the run of ``gram`` units with the smallest hash inside it.  Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so one *family* of windows
stands for dozens.  A family's stretch is the text from its first window's start to its
last one's end.  Three facts follow, and each needs only small rows:

* an anchor that occurs once has no repeated window;
* families with equal stretches repeat each other in full;
* the rest have to be compared window by window, one family for each distinct stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.filters import bit_table, may_hold, rows_that_may_match
from estatelake.llm.words import Words, mix, text_slices
from estatelake.session import fresh_dir

_PLACE_BITS = np.uint64(28)
_BASE = 0x9E3779B97F4A7C15
_ANCHORS_AT_ONCE = 1 << 21


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_units(raw: np.ndarray, begins: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, where each text's begin, and a hash of the ``gram`` bytes (a multiple of 8) from each position."""
    padded = np.concatenate([raw, np.zeros(gram + 8, dtype=np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).astype(np.uint64)
    total = np.zeros(len(raw), dtype=np.uint64)
    for k in range(0, gram, 8):
        total = mix(total + eights[k:k + len(raw)])
    return raw, begins, total


def word_units(raw: np.ndarray, begins: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, where each text's begin, and a hash of the ``gram`` words from each one."""
    words = Words(raw, begins)
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(gram, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(gram):
        total = total * np.uint64(_BASE) + padded[k:k + len(hashes)]
    return hashes, words.first, mix(total)


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` units, with anchors of ``gram`` units."""

    units: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
    size: int
    gram: int

    def families(self, raw: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        """Anchor, stretch hash, text, first and last window, and anchor position of each family."""
        units, first, grams = self.units(raw, begins, self.gram)
        span, n = self.size - self.gram + 1, len(units) - self.size + 1
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        if n <= 0:
            empty = np.zeros(0, dtype=np.int64)
            return {"units": units, "anchor": empty.view(np.uint64), "stretch": empty.view(np.uint64),
                    "text": empty, "start": empty, "stop": empty, "at": empty, "begin": empty}
        places = np.arange(len(grams), dtype=np.uint64)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | places
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[span - width:span - width + n])
        at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        whole = np.flatnonzero(text[:n] == text[self.size - 1:])
        at = at[whole]
        new = np.ones(len(whole), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1] + 1)
        heads = np.flatnonzero(new)
        start, stop = whole[heads], whole[np.append(heads[1:], len(whole)) - 1] if len(heads) else whole[:0]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * _powers(_BASE, len(grams) - 1))])
        back = _powers(pow(_BASE, -1, 1 << 64), len(grams))
        stretch = mix((sums[stop + span] - sums[start]) * back[start] + (stop - start).astype(np.uint64))
        return {"units": units, "anchor": grams[at[heads]], "stretch": stretch, "text": text[start], "start": start,
                "stop": stop, "at": at[heads], "begin": first[text[start]]}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Rows written as Parquet below the session's shared folder: much smaller than a checkpoint of plain numbers."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_anchors(docs: DataFrame, windows: Windows, ranges: int) -> DataFrame:
    """The leading 32 + ``ranges`` bits of anchors that occur more than once, as one column of longs.

    Tasks send sorted runs of four-byte values, one row for each range of anchors.
    """
    def packed(anchors: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(anchors)) >> np.uint64(32 - ranges)
        values = values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]
        part = (values >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        runs = np.split(values.astype(np.uint32), heads[1:])
        return pa.record_batch({"part": part[heads], "anchors": pa.array([run.tobytes() for run in runs[:len(heads)]], pa.binary())})

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, raw, begins in text_slices(batches):
            held.append(windows.families(raw, begins)["anchor"])
            n += len(held[-1])
            if n >= _ANCHORS_AT_ONCE:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(run, np.uint32).astype(np.int64) | part << 32 for batch in batches
                 for part, run in zip(batch.column("part").to_pylist(), batch.column("anchors").to_pylist())]
        if found:
            values = np.sort(np.concatenate(found))
            yield pa.record_batch({"anchor": np.unique(values[1:][values[1:] == values[:-1]])})

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select("text").mapInArrow(anchors, "part long, anchors binary").repartition(tasks, "part")
            .mapInArrow(repeated, "anchor long"))


def shared_families(docs: DataFrame, windows: Windows) -> DataFrame:
    """(anchor, stretch, doc_id, start, stop) of families whose anchor occurs elsewhere, and some others."""
    ranges = min(30, max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    table = bit_table(_shared_anchors(docs, windows, ranges).checkpoint())

    def families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            found = windows.families(raw, begins)
            keep = may_hold(table.value, found["anchor"] >> np.uint64(32 - ranges))
            yield pa.record_batch({
                "anchor": found["anchor"][keep].view(np.int64), "stretch": found["stretch"][keep].view(np.int64),
                "doc_id": rows.column("doc_id").take(pa.array(found["text"][keep])),
                "start": (found["start"] - found["begin"])[keep], "stop": (found["stop"] - found["begin"])[keep]})

    return docs.select("doc_id", "text").mapInArrow(
        families, "anchor long, stretch long, doc_id long, start long, stop long")


def families_to_compare(docs: DataFrame, windows: Windows, firsts: DataFrame,
                        emit: Callable[[dict[str, np.ndarray], np.ndarray, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows that ``emit`` makes of each family in ``firsts`` (anchor, doc_id, start) whose anchor has several stretches there.

    ``emit`` gets the families of some texts, the chosen ones and their doc_ids.
    """
    several = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    chosen = firsts.join(several, "anchor").groupBy("doc_id").agg(F.collect_list("start").alias("starts")).checkpoint()
    texts = rows_that_may_match(docs.select("doc_id", "text"), "doc_id", chosen.select("doc_id")).join(chosen, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            found, starts = windows.families(raw, begins), rows.column("starts")
            text = np.repeat(np.arange(len(starts)), starts.value_lengths().to_numpy())
            wanted = (text << 40) + starts.flatten().to_numpy()
            at = np.flatnonzero(np.isin((found["text"] << 40) + found["start"] - found["begin"], wanted))
            yield emit(found, at, rows.column("doc_id").take(pa.array(found["text"][at])))

    return texts.mapInArrow(read, schema)


def merged(spans: list, size: int) -> np.ndarray:
    """The union of windows first..last of each span, as rows (begin, end) of units that part."""
    ordered = np.array(sorted((s["start"], s["stop"] + size) for s in spans), dtype=np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate(ordered[:, 1])
    new = np.append(True, ordered[1:, 0] > reach[:-1])
    heads = np.flatnonzero(new)
    return np.column_stack([ordered[heads, 0], reach[np.append(heads[1:], len(ordered)) - 1]])
