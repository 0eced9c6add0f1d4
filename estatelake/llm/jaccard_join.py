"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

One minus the Jaccard similarity is a metric, so the distance to a pivot bounds
others.  The join runs in four steps:

1. Documents with equal shingle sets become one node.
2. Two linked sets must share a shingle among the first fifth of each, in any
   order that all documents use.  Every such shingle with at least two nodes is a
   region.  Shingles that only one document has come first in that order and frequent
   ones last, so that a common passage gathers no documents by itself.  Regions with
   the same members are kept once.
3. Each region elects a pivot, the member with the fewest shingles of its own, and
   compares every member with it.  Members linked to it share its component.  By the
   triangle inequality one of them can link to a member outside only if it lies at most
   the link distance nearer to the pivot; the others leave, as does the pivot.
4. What is left is compared in blocks, but only between components that no link joins
   yet.  A block holds bit sketches instead of sets: two sketches differ in at most as
   many bits as the sets in shingles, so most pairs go without a look at their sets and
   only the others become rows.  Those are then compared exactly.

No link between components is lost, and a group of n alike documents costs about n
exact comparisons instead of n².
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.filters import rows_that_may_match
from estatelake.llm.graph import connected_components
from estatelake.llm.words import Words, text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

PLACE_BITS = 25
# The table of shared shingles grows with the texts up to this many bits (128 MB).
MOST_SHARED_BITS = 30
FREQUENT = 8
SKETCH_BITS = 2048
BLOCK = 1024
_PAIRS_AT_ONCE = 1 << 16
_COUNTED_BYTES = 1 << 23


def _distinct(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _levels_of(shingles: np.ndarray, shared: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """0 for shingles that one document has, 1 for those of several, more for frequent ones."""
    place = shingles >> np.uint64(64 - (8 * len(shared)).bit_length() + 1)
    several = shared[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    return several * np.maximum(frequent[shingles >> np.uint64(64 - (len(frequent).bit_length() - 1))], 1)


def _shingle_levels(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables by a shingle's first bits: whether several documents have it, and the bit length of how many if FREQUENT or more do.

    Shingles with equal first bits share their entries.  That can only change the order of
    shingles, so the bounded tables cost no results.  The first one grows with the texts:
    once it is full, shingles of a single document look shared, and every document has
    regions although nothing is like it.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(PLACE_BITS - 3, max(8, tasks.bit_length()))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared_bits = max(PLACE_BITS, min(MOST_SHARED_BITS, (text_bytes // 32).bit_length()))

    def packed(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(sets) >> np.uint64(32 - ranges), return_counts=True)
        part = (values >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(heads, len(values)).astype(np.int32)
        blobs = lambda x: pa.Array.from_buffers(pa.binary(), len(heads), [
            None, pa.py_buffer(ends * np.int32(x.itemsize)), pa.py_buffer(x)])
        return pa.record_batch({"part": part[heads], "shingles": blobs(values.astype(np.uint32)),
                                "n": blobs(np.minimum(n, 65535).astype(np.uint16))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        held = 0
        for _, raw, begins in text_slices(batches):
            sets += _distinct(*Words(raw, begins).shingles(size, lower=True))
            held += len(raw)
            if held >= _COUNTED_BYTES:
                yield packed(sets)
                sets, held = [], 0
        if sets:
            yield packed(sets)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = [], []
        for batch in batches:
            for part, shingles, n in zip(*(batch.column(k).to_pylist() for k in ("part", "shingles", "n"))):
                values.append(np.frombuffer(shingles, np.uint32).astype(np.uint64) | np.uint64(part << 32))
                counts.append(np.frombuffer(n, np.uint16))
        if not values:
            return
        values, counts = np.concatenate(values), np.concatenate(counts)
        order = np.argsort(values)
        values, counts = values[order], counts[order].astype(np.int64)
        heads = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        counts, values = np.add.reduceat(counts, heads), values[heads]
        values, counts = values[counts > 1], counts[counts > 1]
        for part in np.unique(values >> np.uint64(32)):
            own = slice(*np.searchsorted(values, np.array([part, part + np.uint64(1)]) << np.uint64(32)))
            several = np.zeros(1 << (shared_bits - ranges), dtype=bool)
            several[values[own] >> np.uint64(32 + ranges - shared_bits) & np.uint64(len(several) - 1)] = True
            often = counts[own] >= FREQUENT
            places = (values[own][often] >> np.uint64(32 + ranges - PLACE_BITS)).astype(np.uint32)
            heads = np.flatnonzero(np.diff(places.astype(np.int64), prepend=-1))
            level = np.frexp(counts[own][often].astype(np.float64))[1]
            level = np.maximum.reduceat(level, heads) if len(heads) else level
            yield pa.record_batch({"part": [int(part)], "several": [np.packbits(several, bitorder="little").tobytes()],
                                   "places": [places[heads].tobytes()], "levels": [level.astype(np.uint8).tobytes()]})

    found = (docs.select("text").mapInArrow(count, "part long, shingles binary, n binary").repartition(tasks, "part")
             .mapInArrow(levels, "part long, several binary, places binary, levels binary").toArrow())
    shared = np.zeros((1 << ranges, 1 << (shared_bits - ranges - 3)), dtype=np.uint8)
    frequent = np.zeros(1 << PLACE_BITS, dtype=np.uint8)
    for part, several, places, level in zip(*(found[k] for k in ("part", "several", "places", "levels"))):
        shared[part.as_py()] = np.frombuffer(several.as_buffer(), np.uint8)
        frequent[np.frombuffer(places.as_buffer(), np.uint32)] = np.frombuffer(level.as_buffer(), np.uint8)
    return shared.ravel(), frequent


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, node, n_shingles, common, keys): the set's fingerprint, size, share of shingles
    that other documents have, and those of its first shingles that others have."""
    known = docs.sparkSession.sparkContext.broadcast(_shingle_levels(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            nodes, counts, common, keys = [], [], [], []
            for shingles in _distinct(*Words(raw, begins).shingles(size, lower=True)):
                n = len(shingles)
                level = _levels_of(shingles, *known.value)
                order = (shingles >> np.uint64(6)) | (level.astype(np.uint64) << np.uint64(58))
                prefix = n - -(-percent * n // 100) + 1 if n else 0
                first = np.argpartition(order, prefix - 1)[:prefix] if prefix < n else np.arange(n)
                nodes.append(int((shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum().view(np.int64)) if n else None)
                counts.append(n)
                common.append(np.count_nonzero(level) / max(n, 1))
                keys.append(shingles[first[level[first] > 0]].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "node": pa.array(nodes, pa.int64()), "n_shingles": pa.array(counts, pa.int64()),
                "common": pa.array(common, pa.float64()),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
            })

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, node long, n_shingles long, common double, keys array<long>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, shingles, sketch): bit i of the sketch is set when an odd number of shingles fall on i."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches):
            each = _distinct(*Words(raw, begins).shingles(size, lower=True))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in each])]).astype(np.int32)
            odd = [np.bincount(s.view(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1 for s in each]
            yield pa.record_batch({
                "id": rows.column("id"),
                "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each).view(np.int64))),
                "sketch": pa.array([np.packbits(bits.astype(bool)).tobytes() for bits in odd], pa.binary()),
            })

    return docs.select("id", "text").mapInArrow(sets, "id long, shingles array<long>, sketch binary")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, far, linked): the distance of each pair's sets and whether they link."""
    both = F.size(F.array_intersect("x", "y"))
    counted = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
               .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
               .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("total")))
    either = F.col("total") - F.col("both")
    return counted.select("a", "b", (1 - F.col("both") / either).alias("far"),
                          (F.col("both") * 100 >= either * percent).alias("linked")).checkpoint()


def _block_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """(a, b) of members of the blocks ``left`` and ``right`` that may link and whose components differ."""
    def members(column: pa.ListArray) -> tuple[np.ndarray, ...]:
        flat = column.flatten()
        sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint64).reshape(len(flat), -1)
        numbers = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("id", "n", "component"))
        return np.append(0, np.cumsum(column.value_lengths().to_numpy())), sketches, *numbers

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends_a, sketch_a, id_a, n_a, part_a = members(batch.column("left"))
            ends_b, sketch_b, id_b, n_b, part_b = members(batch.column("right"))
            found = [np.zeros((0, 2), dtype=np.int64)]
            for row in range(batch.num_rows):
                right = slice(ends_b[row], ends_b[row + 1])
                step = max(1, _PAIRS_AT_ONCE // max(1, right.stop - right.start))
                for at in range(ends_a[row], ends_a[row + 1], step):
                    left = slice(at, min(at + step, ends_a[row + 1]))
                    differ = np.bitwise_count(sketch_a[left, None] ^ sketch_b[None, right]).sum(axis=2, dtype=np.int64)
                    n, m = n_a[left, None], n_b[None, right]
                    near = differ * (100 + percent) <= (100 - percent) * (n + m)
                    near &= np.minimum(n, m) * 100 >= np.maximum(n, m) * percent
                    i, j = np.nonzero(near & (part_a[left, None] != part_b[None, right]))
                    found.append(np.sort(np.stack([id_a[left][i], id_b[right][j]], axis=1), axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return blocks.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def _near_links(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose connected components are those of the near duplicates in regions.

    ``regions`` are rows (region, id, n, common); ``sets`` holds their members' shingles.
    """
    pivots = regions.groupBy("region").agg(F.min(F.struct(-F.col("common"), "id", "n")).alias("pivot"))
    against = (regions.join(pivots, "region").where("id <> pivot.id")
               .select("region", "id", "n", F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b"),
                       (F.least("n", "pivot.n") / F.greatest("n", "pivot.n")).alias("alike")).checkpoint())
    compared = _compared(against.where(F.col("alike") * 100 >= percent - 1e-6).select("a", "b").distinct(), sets, percent)
    links = compared.where("linked").select("a", "b")

    seen = (against.join(compared, ["a", "b"], "left")
            .select("region", "id", "n", F.coalesce("far", 1 - F.col("alike")).alias("far"),
                    F.coalesce("linked", F.lit(False)).alias("linked")))
    edges = seen.where("not linked").groupBy("region").agg(F.min("far").alias("edge"))
    reach = (100 - percent) / 100 + 1e-9
    left = seen.join(edges, "region").where(~F.col("linked") | (F.col("far") + reach >= F.col("edge")))
    known = connected_components(links)
    left = (left.join(known, "id", "left")
            .select("region", "id", "n", F.coalesce("component", "id").alias("component")).checkpoint())

    parts = left.groupBy("region", "component").agg(F.count("*").alias("m"))
    parts = (parts.groupBy("region").agg(F.sum("m").alias("members"), F.count("*").alias("parts"), F.max_by("component", "m").alias("main"))
             .where("parts > 1"))
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK))
    blocks = (left.join(parts, "region").join(sets.select("id", "sketch"), "id")
              .groupBy("region", (F.col("component") == F.col("main")).alias("in_main"), block.alias("block"))
              .agg(F.collect_list(F.struct("id", "n", "component", "sketch")).alias("held")).checkpoint())
    others = blocks.where("not in_main").select("region", F.col("block").alias("other"), F.col("held").alias("left"))
    blocks = (others.join(blocks.withColumnRenamed("held", "right"), "region")
              .where("in_main or other <= block"))
    return known.union(_compared(_block_pairs(blocks, percent), sets, percent).where("linked").select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike: (doc_id, n_shingles, component_id).

    Two documents link when their sets' intersection holds at least ``percent``
    hundredths of their union.  ``component_id`` is the smallest doc_id reachable
    by links.  A-Z counts as a-z.  With fewer than ``size`` words the whole
    sequence is the one shingle; a document without words or with a null text has
    an empty set and stands alone.  Repeated doc_ids are reported once for each
    row.  Other columns are ignored.  Shingles are compared by 64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = _signatures(docs, size, percent).checkpoint()
    nodes = (signed.where("node is not null").groupBy("node", "n_shingles")
             .agg(F.min("doc_id").alias("id"), F.max("common").alias("common")).checkpoint())
    members = signed.where("node is not null").select("node", F.explode("keys").alias("region")).distinct().checkpoint()
    alike = (members.groupBy("region").agg(F.count("*").alias("m"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                           F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .where("m > 1").groupBy("m", "x", "y").agg(F.min("region").alias("region")).select("region"))
    regions = (members.join(alike, "region").join(nodes, "node")
               .select("region", "id", F.col("n_shingles").alias("n"), "common").checkpoint())
    ids = regions.select("id").distinct().checkpoint()
    texts = rows_that_may_match(docs.withColumnRenamed("doc_id", "id"), "id", ids).join(ids, "id")
    joined = _near_links(regions, _shingle_sets(texts, size).checkpoint(), percent)
    components = connected_components(joined, "id", "component")
    named = nodes.join(components, "id", "left").select("node", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "node", "n_shingles").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(load(spark, tables_dir, "documents"))
