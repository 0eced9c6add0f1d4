"""Thin the borders of areas without opening gaps between neighbours.

Neighbours share their common border point by point.  It is cut at the points where more than
two lines meet, and each piece is thinned by itself (Douglas and Peucker 1973), always in the
same direction, so both neighbours keep the same points of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.tables import GEOMETRY

# Degrees, about 0.1 mm: points closer than this are one.
SNAP_DIGITS = 9


def kept_points(line: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line stay: its ends, and what keeps every other point within ``tolerance``.

    At least one inner point stays, and two where the line returns to its start, so that no
    ring collapses.
    """
    keep = np.zeros(len(line), dtype=bool)
    keep[[0, -1]] = True
    closed = (line[0] == line[-1]).all()
    todo = [(0, len(line) - 1, 2 if closed else 1)]
    while todo:
        first, last, forced = todo.pop()
        if last - first < 2:
            continue
        way, gap = line[last] - line[first], line[first + 1:last] - line[first]
        along = np.clip(gap @ way / max(way @ way, 1e-300), 0, 1)
        off = np.hypot(*(gap - along[:, None] * way).T)
        far = first + 1 + int(off.argmax())
        if forced or off.max() > tolerance:
            keep[far] = True
            todo += [(first, far, max(forced - 1, 0)), (far, last, max(forced - 1, 0))]
    return keep


def thin_ring(ring: np.ndarray, meets: list[int], tolerance: float) -> np.ndarray:
    """A closed ring thinned between the places where it meets other lines, or from its lowest point if there are none."""
    points = ring[:-1]
    start = sorted({i % len(points) for i in meets}) or [int(np.lexsort((np.round(points[:, 1], SNAP_DIGITS), np.round(points[:, 0], SNAP_DIGITS)))[0])]
    turned = np.concatenate([points[start[0]:], points[:start[0] + 1]])
    cuts = [i - start[0] for i in start] + [len(points)]
    out = []
    for a, b in zip(cuts, cuts[1:]):
        line = turned[a:b + 1]
        same = np.round(line, SNAP_DIGITS)
        backwards = same[::-1].tolist() < same.tolist()
        keep = kept_points(same[::-1], tolerance)[::-1] if backwards else kept_points(same, tolerance)
        out.append(line[keep][:-1])
    return np.concatenate([*out, turned[:1]])


def _thin(ring: list[dict], meets: list[int], tolerance: float) -> list[dict]:
    if len(ring) <= 4:
        return ring
    points = thin_ring(np.array([(p["x"], p["y"]) for p in ring]), meets, tolerance)
    return [{"x": x, "y": y} for x, y in points.tolist()]


def simplify(features_deg: DataFrame, tolerance_deg: float) -> DataFrame:
    """Areas with fewer vertices and their number (``n_vertices``); no border moves by more than ``tolerance_deg``.

    Areas of one layer that share the points of a border still share them afterwards.  Where
    neighbours have different points along their border, each side is thinned by itself.
    """
    parts = features_deg.select("feature_id", "layer", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("feature_id", "layer", "part", F.posexplode("rings").alias("ring", "points"))
    snap = F.transform("points", lambda p: F.struct(F.round(p["x"], SNAP_DIGITS).alias("x"), F.round(p["y"], SNAP_DIGITS).alias("y")))
    points = rings.select("feature_id", "layer", "part", "ring", snap.alias("p")).select(
        "feature_id", "layer", "part", "ring", F.posexplode(F.arrays_zip(
            F.slice("p", 1, F.size("p") - 1).alias("at"), F.slice("p", 2, F.size("p") - 1).alias("next"))).alias("place", "side")).select("*", "side.*")
    ways = points.select("layer", "at", F.col("next").alias("to")).union(points.select("layer", F.col("next"), F.col("at"))).where("at <> to").distinct()
    meets = ways.groupBy("layer", "at").agg(F.count("*").alias("n")).where("n > 2").select("layer", "at")
    places = points.join(meets, ["layer", "at"]).groupBy("feature_id").agg(F.collect_list(F.struct("part", "ring", "place")).alias("meets"))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thinned = []
            for geometry, meets_at in zip(batch["geometry"].to_pylist(), batch["meets"].to_pylist()):
                at: dict[tuple[int, int], list[int]] = {}
                for m in meets_at or []:
                    at.setdefault((m["part"], m["ring"]), []).append(m["place"])
                thinned.append([[_thin(ring, at.get((i, k), []), tolerance_deg) for k, ring in enumerate(part)] for i, part in enumerate(geometry or [])])
            yield pa.RecordBatch.from_arrays([batch["feature_id"], batch["layer"], pa.array(thinned, batch["geometry"].type)], ["feature_id", "layer", "geometry"])

    kinds = ", ".join(f"{c} {features_deg.schema[c].dataType.simpleString()}" for c in ("feature_id", "layer"))
    return (features_deg.select("feature_id", "layer", "geometry").join(places, "feature_id", "left")
            .mapInArrow(thin, f"{kinds}, geometry {GEOMETRY}").withColumn("n_vertices", F.size(geo.geometry_vertices("geometry"))))
