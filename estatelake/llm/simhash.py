"""Near duplicates by SimHash fingerprints, found through codewords of the Golay code.

The binary Golay code splits the 23-bit strings perfectly: each has one codeword at most
three bits away.  Taking all codewords within four bits gives one or six of them, and two
strings that differ in at most two bits always share one.  A codeword is named by 12 bits,
so strings that differ a little can be joined on equal keys.

A 64-bit fingerprint has three segments.  If two fingerprints differ in at most two bits,
one segment is equal in both, and the next one shares a codeword.  Each fingerprint gets
those pairs as keys, fingerprints with a common key are joined, and their distance is then
counted.  A key that very many fingerprints share is not compared pair by pair; see
``crowded_links``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.graph import connected_components
from estatelake.llm.spans import WordSpans
from estatelake.llm.words import text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

MOST_DIFFERING_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWD = 16
HOT_SHARE = 1000

_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[9:14] = 32
_BLANK[65:91] += 32

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the generator of the Golay code.
_GENERATOR = 0b101011100011
_LENGTH = 23


def _remainders() -> np.ndarray:
    """The remainder of x^i divided by the generator, for each bit i."""
    out, value = [], 1
    for _ in range(_LENGTH):
        out.append(value)
        value <<= 1
        if value >> 11:
            value ^= _GENERATOR
    return np.array(out, dtype=np.int64)


def _error_patterns() -> np.ndarray:
    """[remainder, k]: up to six bit patterns of at most four bits with that remainder; -1 fills the row."""
    remainders = _remainders()
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for size in range(5):
        for bits in combinations(range(_LENGTH), size):
            found[np.bitwise_xor.reduce(remainders[list(bits)]) if bits else 0].append(sum(1 << b for b in bits))
    return np.array([row + [-1] * (6 - len(row)) for row in found])


_REMAINDERS, _PATTERNS = _remainders(), _error_patterns()


def codewords_near(values: np.ndarray) -> np.ndarray:
    """[value, k]: 12-bit names of the codewords within four bits of 23-bit values; -1 fills the row."""
    remainder = np.zeros(len(values), dtype=np.int64)
    for bit in range(_LENGTH):
        remainder ^= (values >> bit & 1) * _REMAINDERS[bit]
    patterns = _PATTERNS[remainder]
    return np.where(patterns < 0, -1, (values[:, None] ^ patterns) >> 11)


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): the join keys of each 64-bit fingerprint."""
    parts = [(fingerprints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    rows, keys = [], []
    for i, same in enumerate(parts):
        names = codewords_near(parts[(i + 1) % len(parts)])
        row, k = np.nonzero(names >= 0)
        rows.append(row)
        keys.append((same[row] << 12 | names[row, k]) << 2 | i)
    return np.concatenate(rows), np.concatenate(keys)


def _majority_bits(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the bits that are set in over half of its hashes.

    Eight counters share one word: byte k counts a bit of the hashes' byte k.  They are
    read before 256 hashes are summed.
    """
    out = np.zeros(texts, dtype=np.uint64)
    if not len(hashes):
        return out
    n = np.bincount(text, minlength=texts)
    first = np.cumsum(n) - n
    heads = np.flatnonzero((np.arange(len(text)) - first[text]) % 255 == 0)
    parts = np.flatnonzero(np.diff(text[heads], prepend=-1))
    used = text[heads][parts]
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), heads)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), parts, axis=0, dtype=np.int64)
        for lane in range(8):
            out[used] |= (2 * counts[:, lane] > n[used]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fp): the SimHash of each text's runs of ``size`` words, repeats included."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for rows, raw, begins in text_slices(batches):
            words = WordSpans(raw, begins, _BLANK)
            begin, end, text = words.runs(size, short=True)
            data = words.data.tobytes()
            hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "fp": _majority_bits(hashes, text, rows.num_rows).view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, fp long")


def crowded_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``fp`` at most two bits apart, in time linear in their number.

    Two fingerprints are at most two bits apart exactly when some value is at most one bit
    from both.  Each is dealt to the 65 values around it; a value gathers at most 65
    fingerprints, all of them linked with each other, so each is joined with the smallest.
    """
    around = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)])
    return (fps.select("fp", F.explode(around).alias("centre")).groupBy("centre").agg(F.collect_list("fp").alias("near"))
            .where(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
            .where("a <> b").distinct())


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) whose connected components are those of all distinct ``fp`` at most two bits apart."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fp").to_numpy()
            row, key = fingerprint_keys(values)
            yield pa.record_batch({"fp": values[row], "key": key})

    keyed = fps.mapInArrow(keys, "fp long, key long")
    shared = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("m")).where("m > 1"), "key").checkpoint()
    few = shared.where(F.col("m") <= CROWD)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_DIFFERING_BITS)))
    return pairs.select("a", "b").distinct().union(crowded_links(shared.where(F.col("m") > CROWD).select("fp").distinct()))


def simhash_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """Group documents by fingerprints that differ in at most two bits: (doc_id, fingerprint, component_id).

    Words are lower-cased (A-Z) runs without white space.  A text with fewer than ``size``
    words has its whole sequence as its only run; an empty or null text has fingerprint zero
    and is linked like any other.  ``component_id`` is the smallest doc_id reachable by
    links, null if all of a group's ids are null.  Repeated rows are reported one by one.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = fingerprints(docs, size).checkpoint()
    nodes = signed.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).checkpoint()
    linked = connected_components(fingerprint_links(nodes.select("fp"))).withColumnRenamed("id", "fp")
    linked = linked.join(nodes, "fp").select("fp", "component", "least").checkpoint()
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = linked.join(least, "component").select("fp", "component_id")
    named = (nodes.join(joined.withColumn("joined", F.lit(True)), "fp", "left")
             .select("fp", "n", F.when(F.col("joined"), F.col("component_id")).otherwise(F.col("least")).alias("component_id")).checkpoint())
    # At most HOT_SHARE fingerprints can each have so large a share of the rows: they are
    # broadcast, and no other key of the join is large.
    hot = F.broadcast(named.where(F.col("n") * HOT_SHARE > signed.count()).select("fp", "component_id"))
    rest = signed.join(hot, "fp", "left_anti").join(named.select("fp", "component_id"), "fp")
    return signed.join(hot, "fp").union(rest).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table by SimHash."""
    return simhash_groups(load(spark, tables_dir, "documents"))
