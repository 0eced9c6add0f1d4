"""How far the sources of each language differ in the words they use.

Word counts form a matrix for each language: one row a source, one column a term.  Most of
it is empty, since small sources lack most terms.  Columns are dealt to blocks by hash, and
each block is stored as a k²-tree: a quadrant without any count is one empty node.

The distance of two sources sums a difference over all terms.  Two rows of the tree are
walked at once: where both quadrants are empty, every term adds the same known difference,
so only the number of terms is noted; quadrants with a count are opened, down to small
tiles that are compared cell by cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.spans import WordSpans, byte_table, strings
from estatelake.llm.words import text_slices
from estatelake.session import ensure_checkpoint_dir
from estatelake.tables import load

LETTERS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
UNIT = 1_000_000_000
TERMS_PER_BLOCK = 1 << 11
TILE = 16
_SLICE_BYTES = 1 << 21
_TILES_AT_ONCE = 256


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of each term in a group, and how many of its documents have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, begins in text_slices(batches, limit=_SLICE_BYTES):
            words = WordSpans(raw, begins, LETTERS)
            hashes = words.words.hashes()
            order = np.lexsort((words.text, hashes))
            new_term = np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)) != 0
            in_doc = np.flatnonzero(new_term | (np.diff(words.text[order], prepend=-1) != 0))
            term = np.cumsum(new_term)[in_doc] - 1
            names = pa.StructArray.from_arrays([rows.column("lang"), rows.column("source")], ["lang", "source"])
            group = _numbers(rows)[words.text[order][in_doc]]
            sizes = np.diff(np.append(in_doc, len(order)))
            pair = np.lexsort((term, group))
            heads = np.flatnonzero((np.diff(group[pair], prepend=-1) != 0) | (np.diff(term[pair], prepend=-1) != 0))
            if not len(heads):
                continue
            at = order[in_doc[pair[heads]]]
            owner = names.take(pa.array(words.text[at]))
            yield pa.record_batch({
                "lang": owner.field("lang"), "source": owner.field("source"),
                "term": strings(words.data, words.begin[at], words.end[at]),
                "n": np.add.reduceat(sizes[pair], heads), "n_docs": np.diff(np.append(heads, len(pair))),
            })

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def _numbers(rows: pa.RecordBatch) -> np.ndarray:
    """A number for each row that tells its (lang, source) from others of the batch."""
    lang, source = (rows.column(k).dictionary_encode() for k in ("lang", "source"))
    return lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 5) / (total + 5 * terms)), exact for totals up to 9e15."""
    left, whole = counts + 5, totals + 5 * terms
    out = left // whole
    left = left % whole
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // whole
        left = left % whole
    return out + 1


def _pair_sums(cells: np.ndarray, p: np.ndarray, empty: np.ndarray, terms: int) -> np.ndarray:
    """[g, h]: the sum of |p_g - p_h| over all terms of a block.

    ``cells`` are the (source, term) places with a count, ``p`` their shares; ``empty``
    holds each source's share of a term that it lacks.
    """
    rows = len(empty)
    depth = max(0, (-(-max(rows, terms, 1) // TILE) - 1).bit_length())
    tile = cells // TILE
    keys = (tile[:, 0] << 32) | tile[:, 1]
    tiles, place = np.unique(keys, return_inverse=True)
    real = (np.arange(TILE) + np.arange(1 << depth)[:, None] * TILE) < terms
    base = np.append(empty, np.zeros(-rows % TILE, dtype=np.int64)).reshape(-1, TILE)
    values = base[tiles >> 32][:, :, None] * real[tiles & 0xFFFFFFFF][:, None, :]
    values[place, cells[:, 0] % TILE, cells[:, 1] % TILE] = p

    blank = np.zeros((1, 1), dtype=np.int64)
    walk = np.zeros((1, 3), dtype=np.int64)
    for level in range(depth + 1):
        side = TILE << depth - level
        full = np.unique(((tiles >> 32) >> depth - level << 32) | ((tiles & 0xFFFFFFFF) >> depth - level))
        a, b, c = walk.T
        opened = np.isin(a << 32 | c, full) | np.isin(b << 32 | c, full)
        width = np.clip(terms - c * side, 0, side)
        np.add.at(blank, (a[~opened], b[~opened]), width[~opened])
        walk = walk[opened]
        if level < depth:
            used = -(-rows // (side // 2))
            blank = blank.repeat(2, axis=0).repeat(2, axis=1)[:used, :used]
            walk = (2 * walk[:, None, :] + np.array([[i, j, k] for i in (0, 1) for j in (0, 1) for k in (0, 1)])).reshape(-1, 3)
            walk = walk[(walk[:, 0] <= walk[:, 1]) & (walk[:, 1] < used) & (walk[:, 2] * (side // 2) < terms)]
    blank = blank.repeat(TILE, axis=0).repeat(TILE, axis=1)[:rows, :rows]
    height = -(-rows // TILE)
    sums = np.zeros((height, height, TILE, TILE), dtype=np.int64)

    def opened_tiles(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        at = np.searchsorted(tiles, row << 32 | column)
        known = tiles[np.minimum(at, len(tiles) - 1)] == (row << 32 | column)
        out = base[row][:, :, None] * real[column][:, None, :]
        out[known] = values[at[known]]
        return out

    for at in range(0, len(walk), _TILES_AT_ONCE):
        a, b, c = walk[at:at + _TILES_AT_ONCE].T
        far = np.abs(opened_tiles(a, c)[:, :, None, :] - opened_tiles(b, c)[:, None, :, :]).sum(axis=3)
        np.add.at(sums, (a, b), far)
    sums = sums.transpose(0, 2, 1, 3).reshape(height * TILE, height * TILE)[:rows, :rows]
    total = sums + blank * np.abs(empty[:, None] - empty[None, :])
    upper = np.triu(total, 1)
    return upper + upper.T


def _audit_block(top: int):
    """Compare the sources of one block of a language's terms: (lang, source, part, item, value)."""
    def audit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        heads = table.filter(pc.is_null(table["term"])).sort_by([("total", "descending"), ("source", "ascending")])
        rows = table.filter(pc.is_valid(table["term"]))
        sources, totals, kept = heads["source"], heads["total"].to_numpy(), heads["kept"][0].as_py()
        lang = heads["lang"][0].as_py()
        empty = shares(np.zeros(len(totals), dtype=np.int64), totals, kept) if kept else np.zeros(len(totals), dtype=np.int64)
        names = rows["term"].combine_chunks().dictionary_encode()
        term, n = names.indices.to_numpy(), rows["n"].to_numpy()
        terms = len(names.dictionary)
        # Terms that many sources have come first, so that the empty part of the matrix is in one piece.
        column = np.empty(terms, dtype=np.int64)
        column[np.argsort(-np.bincount(term, minlength=terms), kind="stable")] = np.arange(terms)
        source = pc.index_in(rows["source"], value_set=sources.combine_chunks()).to_numpy().astype(np.int64)
        p = shares(n, totals[source], kept) if kept else n
        sums = _pair_sums(np.stack([source, column[term]], axis=1), p, empty, terms)
        g, h = np.nonzero(~np.eye(len(totals), dtype=bool))
        parts = [pa.table({"source": sources.take(pa.array(g)), "part": pa.array(["pair"] * len(g), pa.string()),
                           "item": sources.take(pa.array(h)), "value": sums[g, h]})]
        if len(n):
            whole = np.zeros(terms, dtype=np.int64)
            np.add.at(whole, term, n)
            over = p - shares(whole[term], totals.sum(), kept)
            found = pa.table({"source": rows["source"], "part": pa.array(["term"] * len(n), pa.string()), "item": rows["term"], "value": over})
            found = found.filter(pa.array(over > 0)).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
            first = found["source"].combine_chunks().dictionary_encode().indices.to_numpy()
            begins = np.searchsorted(first, np.arange(first.max() + 1 if len(first) else 0))
            parts.append(found.filter(pa.array(np.arange(len(first)) - begins[first] < top) if len(first) else pa.array([], pa.bool_())))
        out = pa.concat_tables(parts)
        return out.add_column(0, "lang", pa.array([lang] * len(out), pa.string()))

    return audit


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Rank how sources differ in their language: (lang, source, part, item, value, rank).

    Terms are runs of letters, A-Z taken as a-z; a language keeps those in at least
    ``min_docs`` of its documents.  A group's share of a term is 1 + floor(1e9 * (count + 5)
    / (N + 5 V)), with N the group's count of all V kept terms.

    Part ``pair`` has a row for each other source of the language: ``value`` sums the
    absolute differences of both shares over all kept terms, 0 without any.  Part ``term``
    has the ``top`` terms that the source uses more than its whole language does, with the
    difference of shares.  Ranks count from the largest value, equal ones by item.

    A null text, lang or source is taken as empty.  A source without a kept term is compared
    like any other.  Repeated rows count each time.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("source", F.lit("")).alias("source"))
    counts = term_counts(docs).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs).select("lang", "term")
    rows = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n").checkpoint()

    sizes = rows.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kept"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")))
    blocks = lambda kept: F.ceil(F.greatest(kept, F.lit(1)) / TERMS_PER_BLOCK)
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks(F.col("kept")) - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "total", "kept")
    cells = (rows.join(F.broadcast(sizes), "lang")
             .select("lang", F.pmod(F.xxhash64("term"), blocks(F.col("kept"))).alias("block"), "source", "term", "n",
                     F.lit(0).cast("long").alias("total"), "kept"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (heads.union(cells).groupBy("lang", "block")
            .applyInArrow(_audit_block(top), "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranks)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of the documents table."""
    return source_divergence(load(spark, tables_dir, "documents"))
