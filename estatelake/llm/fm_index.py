"""Removal of word sequences that occur more than once, found with compressed FM-indexes.

Every shard indexes the stretches of text whose windows may repeat (see ``windows``) and
streams them against its index: a backward search tells how often each window occurs.
The index is over symbols of several words, so that a window of 35 words takes a few
steps.  Its last column is a wavelet matrix of packed bits, searched for all windows at
once.  Anchors decide the shard, so equal windows always meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.filters import rows_that_may_match
from estatelake.llm.ids import with_row_ids
from estatelake.llm.windows import Windows, families_to_compare, merged, shared_families, word_units
from estatelake.llm.words import Words, mix, text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

GRAM = 8


class WaveletMatrix:
    """Counts how often a symbol occurs before a position of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((level, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, stop = np.zeros(len(symbols), dtype=np.int64), before
        for level, words, ranks, zeros in self.levels:
            one = (symbols >> level & 1).astype(bool)
            ends = []
            for at in (start, stop):
                part = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                ones = ranks[at >> 6] + np.bitwise_count(part)
                ends.append(np.where(one, zeros + ones, at - ones))
            start, stop = ends
        return stop - start


class FmIndex:
    """An index of chains of symbols: ``after[i]`` is the position that follows i, or -1 at an end.

    Suffixes are ordered by their first ``depth`` symbols, which is enough to search
    patterns up to that length.
    """

    def __init__(self, symbols: np.ndarray, after: np.ndarray, depth: int):
        n = len(symbols)
        rank, there = symbols + 1, after
        for _ in range(depth - 1):
            # Ranks by one more symbol: the own one, then the rank of what follows.
            rest = np.where(after >= 0, rank[after], 0)
            order = np.lexsort((rest, symbols))
            new = np.append(True, (symbols[order][1:] != symbols[order][:-1]) | (rest[order][1:] != rest[order][:-1]))
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(new)
        order = np.argsort(rank, kind="stable")
        before = np.full(n, -1, dtype=np.int64)
        before[there[there >= 0]] = np.flatnonzero(there >= 0)
        most = int(symbols.max(initial=0)) + 1
        last = np.where(before[order] >= 0, symbols[before[order]], most)
        self.column = WaveletMatrix(last, int(most).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=most))])
        # Suffixes that end after their symbol come first among those that begin with it.
        self.ending = np.bincount(symbols[there < 0], minlength=most)

    def occurrences(self, patterns: np.ndarray) -> np.ndarray:
        """How often each row of symbols occurs, by backward search."""
        symbol = patterns[:, -1]
        low, high = self.smaller[symbol], self.smaller[symbol + 1]
        for k in reversed(range(patterns.shape[1] - 1)):
            symbol = patterns[:, k]
            base = self.smaller[symbol] + self.ending[symbol]
            low, high = base + self.column.count(symbol, low), base + self.column.count(symbol, high)
        return high - low


def _emit_stretches(size: int):
    def emit(found: dict[str, np.ndarray], chosen: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        start, n = found["start"][chosen], (found["stop"] - found["start"])[chosen] + size
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(start - ends[:-1], n) + np.arange(ends[-1])
        return pa.record_batch({
            "anchor": found["anchor"][chosen].view(np.int64), "doc_id": ids, "start": start - found["begin"][chosen],
            "words": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found["units"][at].view(np.int64)))})

    return emit


def _symbol_words(size: int) -> int:
    """The largest divisor of ``size`` up to its root, as the words of one symbol's stride."""
    return max(k for k in range(1, size + 1) if size % k == 0 and k * k <= 2 * size)


def _repeats_in_shard(size: int):
    stride = _symbol_words(size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        words = table["words"].chunk(0)
        first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        hashes = words.flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        left = first[row + 1] - np.arange(len(hashes))
        padded = np.concatenate([hashes, np.zeros(stride, dtype=np.uint64)])
        total = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(stride):
            total = mix(total + padded[k:k + len(hashes)])
        full = np.flatnonzero(left >= stride)
        symbols = np.zeros(len(hashes), dtype=np.int64)
        symbols[full] = np.unique(total[full], return_inverse=True)[1]
        place = np.full(len(hashes) + stride, -1, dtype=np.int64)
        place[full] = np.arange(len(full))
        after = np.where(left[full] >= 2 * stride, place[full + stride], -1)
        index = FmIndex(symbols[full], after, size // stride)
        for begin in range(0, len(hashes), 1 << 17):
            at = np.arange(begin, min(begin + (1 << 17), len(hashes)))
            at = at[left[at] >= size]
            found = at[index.occurrences(np.column_stack([symbols[at + k] for k in range(0, size, stride)])) > 1]
            start = table["start"].to_numpy()[row[found]] + found - first[row[found]]
            yield pa.record_batch({"doc_id": table["doc_id"].to_numpy()[row[found]], "start": start, "stop": start})

    return search


def repeated_sequences(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, spans) of documents with windows of ``size`` words that also start elsewhere.

    Spans (start, stop) are the first and last window of a run; they may overlap.
    """
    windows = Windows(word_units, size, GRAM)
    families = shared_families(docs, windows).checkpoint()
    stretches = (families.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("f"))
                 .select("anchor", "stretch", "n", F.col("f.doc_id").alias("doc_id"), F.col("f.start").alias("start")).checkpoint())
    copies = (families.join(stretches.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
              .select("doc_id", "start", "stop"))
    compared = families_to_compare(docs, windows, stretches, _emit_stretches(size),
                                   "anchor long, doc_id long, start long, words array<long>")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = compared.repartition(parts, "anchor").mapInArrow(_repeats_in_shard(size), "doc_id long, start long, stop long")
    return copies.union(partial).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated_sequences(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, kept, n_removed) of documents that lose words; others are not returned.

    Every word of a window of ``size`` words whose sequence also starts anywhere else
    goes, in all places, as judged on the whole input.  ``kept`` joins the other words
    by one space.  Null and shorter texts have nothing to lose.  Rows with equal or null
    doc_ids are separate documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return with_row_ids(docs.select("doc_id", "text"), lambda rows: _without_repeats(rows, size))


def _without_repeats(docs: DataFrame, size: int) -> DataFrame:
    found = repeated_sequences(docs, size).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw, begins in text_slices(batches):
            words, rows = Words(raw, begins), []
            for i, (doc_id, spans) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist())):
                gone, a, b = merged(spans, size), words.first[i], words.first[i + 1]
                ends = np.concatenate([[0], gone.ravel(), [b - a]]).reshape(-1, 2) + a
                kept = b" ".join(raw[words.begin[w]:words.end[w]].tobytes() for s, e in ends for w in range(s, e))
                rows.append((doc_id, kept.decode(), int((gone[:, 1] - gone[:, 0]).sum())))
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "kept", "n_removed"])

    texts = rows_that_may_match(docs, "doc_id", found.select("doc_id"))
    return texts.join(found, "doc_id").mapInArrow(cut, "doc_id long, kept string, n_removed long")


def _plain_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, sha256) of each whole text with its words joined by one space."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array([len(r) for r in rows], pa.int64()),
                                   "sha256": pa.array([hashlib.sha256(b" ".join(r)).hexdigest() for r in rows], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_words long, sha256 string")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without repeated sequences of 35 words."""
    docs = load(spark, tables_dir, "documents")
    cut = remove_repeated_sequences(docs).select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("cut_sha256"))
    return (_plain_digest(docs).join(cut, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("cut_sha256", "sha256").alias("kept_sha256")))
