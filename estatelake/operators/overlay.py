"""Merge touching or overlapping areas into one outline for each key.

Neighbours rarely have the same vertices along their common border, so edges cannot simply
be matched.  All edges of a key are first split where they meet or cross; a piece then belongs
to the merged outline if exactly one of its sides is covered.  Pieces run with the covered
side on their left and are followed to rings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.tables import GEOMETRY

# Degrees, about 0.1 mm: points closer than this are one.  Sides are probed ten times as far away.
SNAP_DIGITS, SNAP = 9, 1e-9
_CELLS_AT_ONCE = 1 << 22


def _blocks(rows: int, columns: int) -> list[slice]:
    step = max(1, _CELLS_AT_ONCE // max(1, columns))
    return [slice(i, i + step) for i in range(0, rows, step)]


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def split_edges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """[piece, end, xy]: the distinct pieces of edges a-b between the places where edges meet or cross."""
    way = b - a
    length = np.hypot(*way.T)
    ends = np.unique(np.concatenate([a, b]), axis=0)
    cuts = [(np.arange(len(a)), a), (np.arange(len(a)), b)]
    for part in _blocks(len(a), len(ends)):
        gap = ends[None] - a[part, None]
        along = (gap * way[part, None]).sum(axis=2) / length[part, None]
        near = (np.abs(_cross(way[part, None], gap)) <= SNAP * length[part, None]) & (along > SNAP) & (along < length[part, None] - SNAP)
        edge, at = np.nonzero(near)
        cuts.append((edge + part.start, ends[at]))
    for part in _blocks(len(a), len(a)):
        turn = _cross(way[part, None], way[None])
        gap = a[None] - a[part, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = _cross(gap, way[None]) / turn, _cross(gap, way[part, None]) / turn
        edge, other = np.nonzero((t > 0) & (t < 1) & (u > 0) & (u < 1))
        cuts.append((edge + part.start, np.round(a[edge + part.start] + t[edge, other][:, None] * way[edge + part.start], SNAP_DIGITS)))
    edge, point = (np.concatenate(x) for x in zip(*cuts))
    order = np.lexsort((((point - a[edge]) * way[edge]).sum(axis=1), edge))
    edge, point = edge[order], point[order]
    pieces = np.stack([point[:-1], point[1:]], axis=1)[(edge[1:] == edge[:-1]) & (point[1:] != point[:-1]).any(axis=1)]
    turned = (pieces[:, 0, 0] > pieces[:, 1, 0]) | ((pieces[:, 0, 0] == pieces[:, 1, 0]) & (pieces[:, 0, 1] > pieces[:, 1, 1]))
    pieces[turned] = pieces[turned][:, ::-1]
    return np.unique(pieces, axis=0)


def covered(points: np.ndarray, a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each point lies in any area; area i has the edges from ``first[i]`` on."""
    found = np.zeros(len(points), dtype=bool)
    rise = np.where(a[:, 1] == b[:, 1], 1.0, b[:, 1] - a[:, 1])
    for part in _blocks(len(points), len(a)):
        x, y = points[part, 0, None], points[part, 1, None]
        hit = ((a[:, 1] > y) != (b[:, 1] > y)) & (x < (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / rise + a[:, 0])
        found[part] = (np.add.reduceat(hit, first, axis=1, dtype=np.int64) % 2 == 1).any(axis=1)
    return found


def _rings(pieces: np.ndarray) -> list[np.ndarray]:
    """Follow directed pieces to closed rings, turning left as sharply as possible where several go on."""
    nodes, ends = np.unique(pieces.reshape(-1, 2), axis=0, return_inverse=True)
    start, stop = ends.reshape(-1, 2).T
    angle = np.arctan2(*(pieces[:, 1] - pieces[:, 0]).T[::-1])
    leaving: dict[int, list[int]] = {}
    for i, node in enumerate(start.tolist()):
        leaving.setdefault(node, []).append(i)
    rings, free = [], np.ones(len(pieces), dtype=bool)
    for first in range(len(pieces)):
        ring, at = [], first
        while free[at]:
            free[at] = False
            ring.append(start[at])
            onward = [i for i in leaving.get(int(stop[at]), []) if free[i]]
            if not onward:
                break
            at = max(onward, key=lambda i: (angle[i] - angle[at] + np.pi) % (2 * np.pi))
        if len(ring) > 2:
            rings.append(nodes[ring + ring[:1]])
    return rings


def merged_parts(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> list[list[np.ndarray]]:
    """The parts of the union of all areas; each is an outline followed by its holes."""
    pieces = split_edges(a, b)
    way = pieces[:, 1] - pieces[:, 0]
    aside = np.stack([-way[:, 1], way[:, 0]], axis=1) / np.hypot(*way.T)[:, None] * SNAP * 10
    left, right = (covered(pieces.mean(axis=1) + side, a, b, first) for side in (aside, -aside))
    pieces[right] = pieces[right][:, ::-1]
    rings = _rings(pieces[left != right])
    size = [float(_cross(r[:-1], r[1:]).sum()) / 2 for r in (r - r[0] for r in rings)]
    parts = [[r] for r, s in zip(rings, size) if s > 0]
    for hole, s in zip(rings, size):
        if s < 0:
            side = (hole[:1] + hole[1:2]) / 2
            around = [p for p in parts if covered(side, p[0][:-1], p[0][1:], np.zeros(1, dtype=np.int64))[0]]
            min(around, key=lambda p: np.ptp(p[0], axis=0).prod()).append(hole)
    return parts


def dissolve(features_deg: DataFrame, key: str) -> DataFrame:
    """(key, geometry): the merged areas of all features with the same key.

    Neighbours become one part even if their vertices differ; holes and separate islands
    stay.  One task holds the edges of one key, so a key should stand for one area such as
    a municipality.
    """
    parts = features_deg.select(key, "feature_id", F.posexplode("geometry").alias("part_no", "part"))
    rings = parts.select(key, "feature_id", "part_no", F.explode("part").alias("ring"))
    sides = F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring") - 1).alias("b"))
    edges = rings.select(key, "feature_id", "part_no", F.explode(sides).alias("e")).select(
        key, "feature_id", "part_no", *[F.round(f"e.{end}.{c}", SNAP_DIGITS).alias(end + c) for end in "ab" for c in "xy"])

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("feature_id", "ascending"), ("part_no", "ascending")])
        ax, ay, bx, by = (table[c].to_numpy() for c in ("ax", "ay", "bx", "by"))
        some = (ax != bx) | (ay != by)
        owner = np.stack([table["feature_id"].to_numpy(), table["part_no"].to_numpy()], axis=1)[some]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]).any(axis=1)))[:len(owner)]
        a, b = np.stack([ax, ay], axis=1)[some], np.stack([bx, by], axis=1)[some]
        found = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in merged_parts(a, b, first)] if len(a) else []
        point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
        return pa.table({key: table[key][:1], "geometry": pa.array([found], pa.list_(pa.list_(pa.list_(point))))})

    return edges.groupBy(key).applyInArrow(merge, f"{key} {features_deg.schema[key].dataType.simpleString()}, geometry {GEOMETRY}")
