"""Draw the documents that look most like a target corpus, by hashed word runs.

Both corpora are reduced to counts of feature buckets.  A bucket's gain is the log of how
much more frequent it is in the target than in the documents; a document's weight is the
sum of its gains.  Adding Gumbel noise to the weights and keeping the highest scores draws
without replacement, in proportion to the likelihood ratio.

A feature's bucket is its CRC-32.  The checksum is linear: each byte contributes a value
that depends only on the byte and its distance from the end, and these are XORed.  All
features of a batch are therefore hashed at once from one table, without a loop over words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.spans import WordSpans, byte_table, positions
from estatelake.llm.words import text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load, table_path

LETTERS_AND_DIGITS = byte_table("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")

BLOCK = 64
_ONES = np.uint32(0xFFFFFFFF)
# [distance from the end, byte]: what a byte adds to the checksum.
_ADDS = np.array([[zlib.crc32(bytes([byte]) + bytes(far)) ^ zlib.crc32(bytes(far + 1)) for byte in range(256)]
                  for far in range(BLOCK)], dtype=np.uint32)
# [length]: the checksum register after so many zero bytes.
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32) ^ _ONES
# [place, byte]: what a register's byte becomes after BLOCK more zero bytes.
_ONE_BLOCK_ON = _ADDS[BLOCK - 1 - np.arange(4)]


def _moved(registers: np.ndarray, by: np.ndarray) -> np.ndarray:
    out = by[0][registers & np.uint32(255)]
    for k in range(1, 4):
        out = out ^ by[k][registers >> np.uint32(8 * k) & np.uint32(255)]
    return out


def crc32_of_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``data[begin:end]``; spans may overlap but not be empty.

    Spans are cut into blocks counted from their ends.  Blocks are summed separately;
    then neighbours are folded, half as many in each step.
    """
    if not len(begin):
        return np.zeros(0, dtype=np.uint32)
    blocks = (end - begin + BLOCK - 1) // BLOCK
    span = np.repeat(np.arange(len(begin)), blocks)
    back = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(span))
    stop = end[span] - back * BLOCK
    size = np.minimum(BLOCK, stop - begin[span])
    at, ends = positions(stop - size, size)
    far = np.repeat(ends, size) - 1 - np.arange(len(at))
    registers = np.bitwise_xor.reduceat(_ADDS.ravel()[far << 8 | data[at]], ends - size)
    front = back == blocks[span] - 1
    registers[front] ^= _LENGTHS[size[front]]
    by = _ONE_BLOCK_ON
    while len(registers) > len(begin):
        odd = back & 1 == 1
        registers[odd] = _moved(registers[odd], by)
        back >>= 1
        heads = np.flatnonzero((np.diff(span, prepend=-1) != 0) | (np.diff(back, prepend=-1) != 0))
        registers, span, back = np.bitwise_xor.reduceat(registers, heads), span[heads], back[heads]
        by = np.stack([_moved(row, by) for row in by])
    return registers ^ _ONES


def _features(raw: np.ndarray, begins: np.ndarray, max_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all runs of 1 to ``max_words`` words, one pair of arrays for each run length."""
    words = WordSpans(raw, begins, LETTERS_AND_DIGITS)
    for size in range(1, max_words + 1):
        begin, end, text = words.runs(size)
        yield text, crc32_of_spans(words.data, begin, end) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, raw, begins in text_slices(batches):
            for _, bucket in _features(raw, begins, max_words, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def importance_sample(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000,
                      min_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Score every document and rank those drawn: (doc_id, n_features, weight, score, rank).

    Features are all runs of 1 to ``max_words`` words of whole texts, with repeats.  Of the
    documents with at least ``min_words`` words, ``percent`` hundredths (rounded down) with
    the highest scores are drawn and get rank 1, 2, 3...; the others have a null rank.  Ties
    go to the smaller doc_id.  The noise depends on the seed and doc_id alone, so a second
    run draws the same documents.

    A null or empty text has no features and weight 0.  A null doc_id gets the noise of an
    empty id and loses ties.  Repeated rows are scored and ranked one by one.  An empty
    target is allowed: gains then only tell rare buckets from frequent ones.  Other columns
    are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    s, t = bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets)
    ratio = ((t + 1.0) * float(s.sum() + buckets)) / ((s + 1.0) * float(t.sum() + buckets))
    gains = docs.sparkSession.sparkContext.broadcast(np.floor(1000 * np.log(ratio)).astype(np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            n, weight = np.zeros((2, rows.num_rows), dtype=np.int64)
            n_words = None
            for text, bucket in _features(raw, begins, max_words, buckets):
                ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
                total = np.append(0, np.cumsum(gains.value[bucket]))
                n += np.diff(ends)
                weight += total[ends[1:]] - total[ends[:-1]]
                n_words = np.diff(ends) if n_words is None else n_words
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_features": n, "weight": weight,
                                   "eligible": n_words >= min_words})

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long, eligible boolean").checkpoint()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    # Range-partitioned and sorted rows are stored, so a row's id tells its partition and place in it.
    ordered = (weighed.withColumn("score", F.col("weight") + noise)
               .orderBy(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("row", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    drawn = percent * sum(r.eligible for r in sizes) // 100
    before = np.append(0, np.cumsum([r.n for r in sizes]))
    offsets = docs.sparkSession.createDataFrame(
        [(r.part, int(n) + 1) for r, n in zip(sizes, before)], "part long, first long")
    rank = F.col("first") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table, resampled towards the benchmark items."""
    return importance_sample(load(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "benchmark")))
