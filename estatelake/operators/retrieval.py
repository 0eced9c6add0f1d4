"""Exact vector search without materialising all pairs.

Vectors are grouped by (label, length) and cut into hash blocks of bounded
size.  Each pair of blocks of a group meets once.  Vectors reach a task as
sorted rows, so it holds two blocks at a time whatever the number of pairs it
gets; their cosine similarities are one small matrix, and only each query's
top k candidates in that block leave the task.  A final window keeps the top k
per query over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 512
SEARCH_BLOCK_SIZE = 2048
# One task compares a block with this many others at most.
BLOCKS_PER_PART = 16
ROWS_AT_ONCE = 64


def usable_vectors(df: DataFrame, id_col: str, vec_col: str, label_col: str) -> DataFrame:
    norm2 = F.aggregate(vec_col, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return df.filter(F.col(vec_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("vid"), F.col(label_col).cast("string").alias("grp"),
        F.size(vec_col).alias("dim"), F.col(vec_col).alias("vec"), norm2.alias("_n2")
    ).filter(F.col("_n2") > 0).drop("_n2")


def _looks(v: DataFrame, block_size: int) -> DataFrame:
    """The vectors once for each block that they are compared with, ``home``, and the part of that block's work."""
    sizes = v.groupBy("grp", "dim").agg(F.count(F.lit(1)).alias("_n"))
    last = F.greatest(F.lit(0), F.ceil(F.col("_n") / F.lit(block_size)) - 1).cast("int")
    vb = v.join(sizes.select("grp", "dim", last.alias("last")), ["grp", "dim"]).withColumn(
        "blk", F.pmod(F.xxhash64("vid"), F.col("last") + 1).cast("int"))
    part = F.floor(F.col("blk") / BLOCKS_PER_PART).cast("int")
    # A block looks into itself and those after it, and is at home in every part of its own work.
    visits = F.transform(F.sequence("blk", "last"), lambda home: F.struct(home.alias("home"), part.alias("part")))
    stays = F.transform(F.slice(F.sequence(F.lit(0), part), F.lit(1), part), lambda x: F.struct(F.col("blk").alias("home"), x.alias("part")))
    return vb.withColumn("to", F.explode(F.concat(visits, stays))).select("grp", "dim", "to.home", "to.part", "blk", "vid", "vec")


def _units(vectors: np.ndarray) -> np.ndarray:
    by_dim = vectors.astype(np.float64).T.copy()
    return by_dim / np.sqrt(sum(x * x for x in by_dim))


def _cosines(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Cosine similarities of unit vectors, summed in the order of the dimensions so that equal vectors score equally."""
    total = np.zeros((q.shape[1], c.shape[1]))
    for at in range(0, len(total), ROWS_AT_ONCE):
        rows = total[at:at + ROWS_AT_ONCE]
        for x, y in zip(q[:, at:at + ROWS_AT_ONCE], c):
            rows += x[:, None] * y
    return total


def _top(scores: np.ndarray, q: np.ndarray, c: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best columns of each row, equal scores by smaller id."""
    least = np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None] if k < len(c) else -np.inf
    i, j = np.nonzero((scores >= least) & np.isfinite(scores))
    order = np.lexsort((c[j], -scores[i, j], i))
    i, j = i[order], j[order]
    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
    i, j = i[keep], j[keep]
    return pa.record_batch({"query_id": q[i], "vec_id": c[j], "similarity": scores[i, j]})


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """((grp, dim, home, part, blk), ids, vectors) of sorted rows, one block at a time."""
    now, ids, vectors = None, [], []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("grp", "dim", "home", "part", "blk"))))
        heads = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for a, b in zip(heads, [*heads[1:], len(keys)]):
            if keys[a] != now:
                if ids:
                    yield now, np.concatenate(ids), np.concatenate(vectors)
                now, ids, vectors = keys[a], [], []
            rows = batch.slice(a, b - a)
            ids.append(rows.column("vid").to_numpy())
            vectors.append(rows.column("vec").flatten().to_numpy().reshape(b - a, -1))
    if ids:
        yield now, np.concatenate(ids), np.concatenate(vectors)


def _topk_in_block_pairs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, home, part, blk), ids, vectors in _read_blocks(batches):
            units = _units(vectors)
            if blk == home:                                    # comes first of those that look into it
                home_ids, home_units = ids, units
                if part != blk // BLOCKS_PER_PART:
                    continue
            scores = _cosines(units, home_units)
            scores[(ids[:, None] == home_ids) | ~np.isfinite(scores)] = -np.inf
            yield _top(scores, ids, home_ids, k)
            if blk != home:
                yield _top(scores.T, home_ids, ids, k)
    return run


def vector_search(df: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding",
                  label_col: str = "label", block_size: int = SEARCH_BLOCK_SIZE) -> DataFrame:
    """Top-k cosine neighbours of every vector among vectors of the same label and length."""
    looks = _looks(usable_vectors(df, id_col, vec_col, label_col).withColumn("vid", F.col("vid").cast("long")), block_size)
    work = ["grp", "dim", "home", "part"]
    hits = (looks.repartition(*work).sortWithinPartitions(*work, F.desc("blk"))
            .mapInArrow(_topk_in_block_pairs(k), "query_id long, vec_id long, similarity double"))
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("vec_id"))
    return (hits.withColumn("hit_rank", F.row_number().over(w).cast("int")).filter(F.col("hit_rank") <= k)
            .select("query_id", "hit_rank", "vec_id", "similarity"))


def search_with_queries(index: DataFrame, queries: DataFrame, k: int, index_id: str = "chunk_id",
                        query_id: str = "query_id", vec_col: str = "embedding") -> DataFrame:
    """Top-k index rows for each query vector (exact cosine), with the same blocking."""
    idx = index.select(F.col(index_id).alias("vid_s"), F.col(vec_col).alias("vec"), F.size(vec_col).alias("dim"))
    qs = queries.select(F.col(query_id).alias("qid_s"), F.col(vec_col).alias("vec"), F.size(vec_col).alias("dim"))
    n_idx_blocks = 1 + idx.count() // BLOCK_SIZE
    ib = idx.withColumn("blk", F.pmod(F.xxhash64("vid_s"), F.lit(n_idx_blocks))).groupBy("dim", "blk").agg(
        F.collect_list(F.struct(F.col("vid_s").alias("vid"), "vec")).alias("c_items"))
    qb = qs.withColumn("qblk", F.pmod(F.xxhash64("qid_s"), F.lit(1 + qs.count() // BLOCK_SIZE))).groupBy(
        "dim", "qblk").agg(F.collect_list(F.struct(F.col("qid_s").alias("vid"), "vec")).alias("q_items"))
    schema = "query_id string, hit string, similarity double"

    def run(batches):
        for pdf in batches:
            rows = []
            for q_items, c_items in zip(pdf["q_items"], pdf["c_items"]):
                Q = np.array([r["vec"] for r in q_items], dtype=np.float64)
                C = np.array([r["vec"] for r in c_items], dtype=np.float64)
                Q /= np.maximum(np.linalg.norm(Q, axis=1, keepdims=True), 1e-12)
                C /= np.maximum(np.linalg.norm(C, axis=1, keepdims=True), 1e-12)
                S = Q @ C.T
                cids = [r["vid"] for r in c_items]
                for i, qr in enumerate(q_items):
                    for j in np.argsort(-S[i], kind="stable")[:k]:
                        rows.append((qr["vid"], cids[j], float(S[i, j])))
            yield pd.DataFrame(rows, columns=["query_id", "hit", "similarity"])

    hits = qb.join(ib, "dim").select("q_items", "c_items").mapInPandas(run, schema)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("hit"))
    return (hits.withColumn("hit_rank", F.row_number().over(w).cast("int")).filter(F.col("hit_rank") <= k)
            .withColumnRenamed("hit", index_id))
