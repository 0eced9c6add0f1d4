"""Documents that contain benchmark items.

An item is short and a document may be very long, so their Jaccard similarity says
nothing; what counts is the share of the item's shingles that the document has.  Items
are sketched by their smallest shingle hashes.  The sketch grows with the item's size
class: it has more hashes than an item that is contained can miss, so every contained
item shares one with the document.  Candidates are then checked on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.words import Words, text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load, table_path

BLOCK_SHINGLES = 1 << 20
_SLOTS = 1 << 20


def _item_shingles(items: DataFrame, size: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            words = Words(raw, begins)
            hashes, first = words.shingles(size, lower=True)
            long_enough = np.diff(words.first) >= size
            each = [np.unique(hashes[a:b]) if fits else hashes[:0] for a, b, fits in zip(first[:-1], first[1:], long_enough)]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in each])]).astype(np.int32)
            yield pa.record_batch({"item_id": rows.column("item_id"), "shingles": pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(each).view(np.int64)))})

    return items.select("item_id", "text").mapInArrow(read, "item_id long, shingles array<long>").where("size(shingles) > 0")


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray]], size: int, percent: int) -> DataFrame:
    """Search one block of items in all documents, in a single pass without a shuffle."""
    ids, sets = [i for i, _ in items], [s for _, s in items]
    # Size classes are powers of two; a sketch fits the largest item of its class.
    sketch = [s[:(100 - percent) * (1 << (len(s) - 1).bit_length()) // 100 + 1] for s in sets]
    hashes, owner = np.concatenate(sketch), np.repeat(np.arange(len(sets)), [len(s) for s in sketch])
    order = np.argsort(hashes, kind="stable")
    block = docs.sparkSession.sparkContext.broadcast((ids, sets, hashes[order], owner[order]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, hashes, owner = block.value
        slots = np.zeros(_SLOTS, dtype=bool)
        slots[hashes & np.uint64(_SLOTS - 1)] = True
        for rows, raw, begins in text_slices(batches):
            shingles, first = Words(raw, begins).shingles(size, lower=True)
            at = np.flatnonzero(slots[shingles & np.uint64(_SLOTS - 1)])
            low, high = (np.searchsorted(hashes, shingles[at], side=side) for side in ("left", "right"))
            n = high - low
            item = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            doc = np.searchsorted(first, np.repeat(at, n), side="right") - 1
            found: dict[str, list] = {"row": [], "item_id": [], "n_shared": [], "n_shingles": []}
            for d, i in np.unique(np.column_stack([doc, item]), axis=0):
                shared = int(np.isin(sets[i], shingles[first[d]:first[d + 1]]).sum())
                if 100 * shared >= percent * len(sets[i]):
                    for name, value in zip(found, (d, ids[i], shared, len(sets[i]))):
                        found[name].append(value)
            docs_found = rows.column("doc_id").take(pa.array(found.pop("row"), pa.int64()))
            yield pa.record_batch({"doc_id": docs_found} | {k: pa.array(v, pa.int64()) for k, v in found.items()})

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, item_id long, n_shared long, n_shingles long")


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) of each document with at least ``percent`` hundredths of an item.

    Shares are of the item's distinct ``size``-word shingles; A-Z counts as a-z.
    Items with a null text or fewer than ``size`` words are too short to tell a copy
    from chance and match nothing.  Items are broadcast in blocks of about
    BLOCK_SHINGLES shingles, with one pass over the documents for each block.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = _item_shingles(items, size).checkpoint()
    blocks = int(sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK_SHINGLES + 1
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, n_shingles long")
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(_search(docs, [(r.item_id, np.array(r.shingles, dtype=np.int64).view(np.uint64)) for r in rows], size, percent))
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    return contained_items(load(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "benchmark")))
