"""Removal of long byte strings that occurred before.

Suffixes are range-partitioned by their leading bytes, with splitters that Spark
samples, and every bucket sorts its own by multikey quicksort: eight bytes at a time, and
only among suffixes that are still equal.  Suffixes that agree in their leading bytes
never part, so no match crosses a bucket.  Only suffixes that can lie in a repeated
window take part (see ``windows``): one in about thirty starts, and of families with equal
text only the first.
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
from estatelake.llm.windows import Windows, byte_units, families_to_compare, merged, shared_families, stored
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

GRAM = 40
# A suffix stands for windows that start at up to this many neighbouring bytes.
STARTS = 8


def _emit_suffixes(size: int):
    """Rows for groups of up to STARTS windows: the bytes all share, those around them, and which windows there are."""
    core = size - STARTS + 1

    def emit(found: dict[str, np.ndarray], chosen: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        start, stop, at = (found[k][chosen] for k in ("start", "stop", "at"))
        low, high = (at - stop) // STARTS, (at - start) // STARTS
        n = high - low + 1
        row = np.repeat(np.arange(len(chosen)), n)
        group = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[row]
        begin = at[row] - group * STARTS
        units = np.concatenate([np.zeros(STARTS, np.uint8), found["units"], np.zeros(size + STARTS, np.uint8)])
        texts = np.lib.stride_tricks.sliding_window_view(units, core + 2 * STARTS - 2)[begin + 1]
        first = np.maximum(start[row], begin - STARTS + 1) - begin
        last = np.minimum(stop[row], begin) - begin
        flat = lambda part: pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(part.shape[1]), len(part), [None, pa.py_buffer(np.ascontiguousarray(part))]).cast(pa.binary())
        side = STARTS - 1
        return pa.record_batch({
            "suffix": flat(texts[:, side:side + core]), "around": flat(np.hstack([texts[:, :side], texts[:, side + core:]])),
            "doc_id": ids.take(pa.array(row)), "begin": begin - found["begin"][chosen][row],
            "first": first, "last": last})

    return emit


def multikey_order(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of bytes, and number the groups of equal rows in that order."""
    words = np.ascontiguousarray(np.pad(suffixes, ((0, 0), (0, -suffixes.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order, group = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    for k in range(words.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((words[order[tied], k], group[tied]))]
        value = words[order, k]
        new = group[1:] != group[:-1]
        equal = np.zeros(len(group), dtype=bool)
        equal[tied] = True
        new |= (value[1:] != value[:-1]) & equal[1:] & equal[:-1]
        group = np.concatenate([[0], np.cumsum(new)])
    return order, group


def _repeats_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows (doc_id, start, stop) of sorted suffixes that an earlier text position starts as well."""
    parts = list(batches)
    table = pa.Table.from_batches(parts).combine_chunks() if parts else None
    if table is None or not table.num_rows:
        return
    as_rows = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), dtype=np.uint8).reshape(table.num_rows, -1)
    order, group = multikey_order(as_rows("suffix"))
    tied = np.bincount(group)[group] > 1
    order, group = order[tied], group[tied]
    around = as_rows("around")[order]
    doc, begin, first, last = (table[k].to_numpy()[order] for k in ("doc_id", "begin", "first", "last"))
    for shift in range(STARTS):
        here = np.flatnonzero((first <= -shift) & (last >= -shift))
        # The window starts ``shift`` bytes before the shared ones and ends as much earlier after them.
        rest = np.zeros((len(here), 8), dtype=np.uint8)
        rest[:, :STARTS - 1] = around[here, STARTS - 1 - shift:2 * STARTS - 2 - shift]
        rest = rest.view("<u8")[:, 0]
        rank = np.lexsort((begin[here], doc[here], rest, group[here]))
        here, rest = here[rank], rest[rank]
        again = np.flatnonzero((group[here][1:] == group[here][:-1]) & (rest[1:] == rest[:-1])) + 1
        found = here[again]
        start = begin[found] - shift
        yield pa.record_batch({"doc_id": doc[found], "start": start, "stop": start})


def repeated_strings(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, spans) of documents with strings of ``size`` bytes that also start earlier.

    Earlier is a smaller doc_id, or the same document and a smaller position.
    Spans (start, stop) are the first and last window of a run; they neither overlap nor touch.
    """
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": int(a), "stop": int(b) - size} for a, b in merged(spans, size)]
                    for spans in batch.column("spans").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(runs, batch.column("spans").type)})

    windows = Windows(byte_units, size, GRAM)
    families = stored(shared_families(docs, windows), "families")
    firsts = stored(families.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "start")).alias("f"), F.count("*").alias("n"))
                    .select("anchor", "stretch", "f.doc_id", "f.start", "n"), "first-families")
    copied = firsts.where("n > 1").select("anchor", "stretch", F.col("doc_id").alias("d"), F.col("start").alias("s"))
    copies = (rows_that_may_match(families, "stretch", copied.select("stretch")).join(copied, ["anchor", "stretch"])
              .where("doc_id <> d or start <> s").select("doc_id", "start", "stop"))
    suffixes = families_to_compare(docs, windows, firsts, _emit_suffixes(size),
                                   "suffix binary, around binary, doc_id long, begin long, first long, last long")
    parts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    partial = suffixes.repartitionByRange(int(parts), "suffix").mapInArrow(_repeats_in_bucket, "doc_id long, start long, stop long")
    return (copies.union(partial).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
            .mapInArrow(unite, "doc_id long, spans array<struct<start:long,stop:long>>"))


def remove_repeated_strings(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) of documents that lose bytes; others are not returned.

    Every byte of a string of ``size`` bytes that also starts earlier goes, as judged
    on the whole input.  ``kept`` is binary, since a cut may part a character.  Null
    and shorter texts have nothing to lose.  Rows with equal doc_ids are separate documents
    in the order of their texts; those without one come last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return with_row_ids(docs.select("doc_id", "text"), lambda rows: _without_repeats(rows, size))


def _without_repeats(docs: DataFrame, size: int) -> DataFrame:
    found = repeated_strings(docs, size).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "spans"))):
                data, gone = text.encode(), merged(spans, size)
                ends = np.concatenate([[0], gone.ravel(), [len(data)]])
                rows.append((doc_id, b"".join(data[a:b] for a, b in ends.reshape(-1, 2)), int((gone[:, 1] - gone[:, 0]).sum()), len(gone)))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "kept", "n_removed", "n_spans"])

    texts = rows_that_may_match(docs, "doc_id", found.select("doc_id"))
    return texts.join(found, "doc_id").mapInArrow(cut, "doc_id long, kept binary, n_removed long, n_spans long")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without repeated strings of 100 bytes."""
    docs = load(spark, tables_dir, "documents")
    cut = remove_repeated_strings(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    data = F.coalesce("text", F.lit("")).cast("binary")
    return (docs.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("sha256"))
            .join(cut, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256")))
