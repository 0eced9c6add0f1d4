"""Polygon layers delivered as Shapefile sets, decoded in blocks of records.

The ``.shx`` file of a set lists where each record lies.  It is used to cut the ``.shp`` and
``.dbf`` files into blocks, which executors decode independently, so one large set is the
work of many tasks.  Rings are grouped into parts by orientation (clockwise outlines,
counter-clockwise holes, as the format prescribes); attributes come from the dBASE table in
the encoding of the ``.cpg`` file, the CRS from the ``AUTHORITY`` code of the ``.prj`` text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import broadcast_if_small
from estatelake.sources.files import read_binary_files
from estatelake.sources.sinks import persist_run_table

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"


def _signed_area(ring):
    return sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(ring, ring[1:])) / 2.0


def decode_records(data: bytes) -> list[list[list[list[tuple[float, float]]]]]:
    """Polygon records that follow each other in a .shp file, as parts > rings > (x, y) vertices."""
    out = []
    pos = 0
    n = len(data)
    while pos + 8 <= n:
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        rec = data[pos + 8: pos + 8 + words * 2]
        pos += 8 + words * 2
        shape_type = struct.unpack("<i", rec[:4])[0]
        if shape_type == 0:
            out.append([])
            continue
        n_parts, n_points = struct.unpack("<ii", rec[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", rec[44:44 + 4 * n_parts]))
        pts_off = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", rec[pts_off:pts_off + 16 * n_points])
        pts = list(zip(coords[0::2], coords[1::2]))
        rings = [pts[s:e] for s, e in zip(starts, starts[1:] + [n_points])]
        parts: list[list] = []
        for ring in rings:
            if _signed_area(ring) < 0 or not parts:   # clockwise: a new outline
                parts.append([ring])
            else:
                parts[-1].append(ring)
        out.append(parts)
    return out


def text_encoding(cpg: str | None) -> str:
    """The encoding that a set's .cpg file names (``UTF-8``, ``SJIS``, ``932``...); UTF-8 without one."""
    name = (cpg or "").strip().lower()
    return "cp932" if "932" in name or "jis" in name else name or "utf-8"


def decode_dbf(data: bytes, encoding: str = "utf-8") -> list[dict]:
    """Attribute rows of a dBASE table, or of its header and a run of rows; bytes that are no text in ``encoding`` are an error."""
    header_len, rec_len = struct.unpack("<HH", data[8:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        ftype = chr(data[pos + 11])
        length = data[pos + 16]
        fields.append((name, ftype, length))
        pos += 32
    rows = []
    for i in range((len(data) - header_len) // rec_len):
        rec = data[header_len + i * rec_len: header_len + (i + 1) * rec_len]
        off = 1
        row = {}
        for name, ftype, length in fields:
            raw = rec[off:off + length]
            off += length
            text = raw.decode(encoding).strip()
            if ftype in "NF":
                row[name] = None if text == "" else (int(text) if re.fullmatch(r"-?\d+", text) else float(text))
            else:
                row[name] = None if text == "" else text
        rows.append(row)
    return rows


def crs_from_prj(text: str | None) -> str | None:
    if not text:
        return None
    codes = re.findall(r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]', text)
    return f"EPSG:{codes[-1]}" if codes else None


SHAPE_OUTPUT = (f"stem string, record_no long, attributes map<string,string>, crs string, geometry {GEOMETRY}")
BLOCK_BYTES = 16 << 20


def _blocks(data: bytes) -> list[dict]:
    start, size = np.frombuffer(data, ">i4", offset=100).astype(np.int64).reshape(-1, 2).T * 2
    end = start + size + 8
    new = (start[1:] != end[:-1]) | (start[1:] // BLOCK_BYTES != start[:-1] // BLOCK_BYTES)
    first = np.flatnonzero(np.append(True, new)[:len(start)])
    last = np.append(first[1:], len(start))
    return [{"first": a, "n": b - a, "start": start[a], "size": end[b - 1] - start[a]} for a, b in zip(first, last)]


def record_blocks(index: str) -> Column:
    """Runs of records of about ``BLOCK_BYTES`` that lie side by side, from the content of .shx files."""
    def blocks(contents: pd.Series) -> pd.Series:
        return contents.map(_blocks)

    return F.pandas_udf(blocks, "array<struct<first:long,n:long,start:int,size:int>>")(index)


def _little_endian(data: str, place: int, length: int) -> Column:
    """The unsigned number in ``length`` bytes from ``place`` (counted from 0)."""
    return F.conv(F.concat(*[F.hex(F.substring(data, place + i + 1, 1)) for i in reversed(range(length))]), 16, 10).cast("long")


def _decode_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            shapes = decode_records(block.shapes)
            encoding = text_encoding((block.cpg or b"").decode("ascii", errors="ignore"))
            attrs = decode_dbf(block.header + block.rows, encoding) if block.header else [{} for _ in shapes]
            crs = crs_from_prj((block.prj or b"").decode("utf-8", errors="replace"))
            yield pd.DataFrame([{
                "stem": block.stem, "record_no": block.first + i, "attributes": {k: None if v is None else str(v) for k, v in a.items()}, "crs": crs,
                "geometry": [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts],
            } for i, (parts, a) in enumerate(zip(shapes, attrs, strict=True))])


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature of every Shapefile set below ``folder``.

    A set without a .dbf file has no attributes; one whose .dbf file has another number of
    rows than it has shapes is an error.
    """
    def files(kind: str) -> DataFrame:
        return read_binary_files(spark, folder, f"*.{kind}").select(
            F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("stem"), F.col("content").alias(kind))

    index = broadcast_if_small(files("shx").select(
        "stem", record_blocks("shx").alias("blocks"), ((F.length("shx") - 100) / 8).cast("long").alias("n_shapes")), 100_000)
    shapes = files("shp").join(index, "stem").select("stem", F.explode(F.transform("blocks", lambda b: F.struct(
        b["first"].alias("first"), F.substring("shp", b["start"] + 1, b["size"]).alias("shapes")))).alias("b")).select("stem", "b.*")
    n_rows, header, width = (_little_endian("dbf", place, length) for place, length in ((4, 4), (8, 2), (10, 2)))
    unequal = F.raise_error(F.concat("stem", F.lit(": "), "n_shapes", F.lit(" shapes but "), "n_rows", F.lit(" attribute rows")))
    rows = files("dbf").select("*", n_rows.alias("n_rows"), header.cast("int").alias("head"), width.alias("width")).join(index, "stem").select(
        "stem", F.substring("dbf", F.lit(1), F.col("head")).alias("header"),
        F.explode(F.when(F.col("n_rows") != F.col("n_shapes"), unequal).otherwise(F.transform("blocks", lambda b: F.struct(
            b["first"].alias("first"), F.substring("dbf", (F.col("head") + b["first"] * F.col("width") + 1).cast("int"),
                                                   (b["n"] * F.col("width")).cast("int")).alias("rows"))))).alias("b")).select("stem", "header", "b.*")
    blocks = shapes.join(rows, ["stem", "first"], "left").join(files("prj"), "stem", "left").join(files("cpg"), "stem", "left")
    return blocks.repartition("stem", "first").mapInPandas(_decode_blocks, SHAPE_OUTPUT)


def geometry_summary(geom_col: str = "geometry") -> list:
    rings = F.flatten(F.col(geom_col))
    verts = F.flatten(rings)
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    return [F.size(geom_col).alias("n_parts"), F.size(rings).alias("n_rings"), F.size(verts).alias("n_vertices"),
            F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")]


def ingest_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bronze rows: feature id, layer, source file, CRS and a geometry summary."""
    s = read_shapefiles(spark, folder)
    a = F.col("attributes")
    return persist_run_table(s.select(a["feature_id"].cast("bigint").alias("feature_id"), a["layer"].alias("layer"),
                    a["source_fil"].alias("source_file"), "crs", *geometry_summary()), "map_areas_shapefile")
