"""Geometry as column maths: distances, a hexagonal cell grid, point-in-polygon.

Geometry layout: a polygon feature is ``array<array<array<struct<x,y>>>>``
(parts, then rings, then closed vertex lists; the first ring of a part is
its outline, later rings are holes; x is longitude, y latitude once in
degrees).  Points are plain ``lat``/``lng`` double columns.

The hex grid
------------
Cells are pointy-top hexagons laid on an equirectangular plane
(x = R * lng * cos(35°), y = R * lat, radians), addressed by axial
coordinates (q, r) and packed with the resolution into one 64-bit id.
Resolution ``res`` has edge length ``EDGE_M[res]`` (about 3.7 km, 531 m
and 201 m for 6, 8 and 9).  The grid is a planar stand-in for a global
hierarchical index: ids are *not* interchangeable with other systems, but
every operation here (point to cell, cell centre, k-ring, fill, cover) is
exact on this plane, which is all a cell-keyed equi-join needs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
GRID_PARALLEL_DEG = 35.0
_COS0 = math.cos(math.radians(GRID_PARALLEL_DEG))
_M_PER_RAD = EARTH_RADIUS_M

# Edge length in metres by resolution: 6 for administrative areas, 8 for the
# population mesh and heat map, 9 for property-level joins.  Other
# resolutions follow the aperture-7 rule (edge shrinks by sqrt(7) a level).
EDGE_M = {6: 3724.5, 8: 531.4, 9: 200.8}


def edge_m(res: int) -> float:
    if res in EDGE_M:
        return EDGE_M[res]
    return EDGE_M[9] * math.sqrt(7) ** (9 - res)


_OFFSET = 1 << 27
_SQRT3 = math.sqrt(3.0)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- distances

def haversine_m(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    lat1, lng1, lat2, lng2 = map(_c, (lat1, lng1, lat2, lng2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def degrees_lat_for_m(metres: float) -> float:
    """Latitude span (degrees) of ``metres`` along a meridian on the sphere."""
    return math.degrees(metres / EARTH_RADIUS_M)


def degrees_lng_for_m(metres: float, max_abs_lat: float) -> float:
    """Longitude span that covers ``metres`` everywhere up to ``max_abs_lat``."""
    return math.degrees(metres / (EARTH_RADIUS_M * math.cos(math.radians(max_abs_lat))))


# ---------------------------------------------------------------- hex grid

def plane_x(lng: Column) -> Column:
    return F.radians(lng) * F.lit(_M_PER_RAD * _COS0)


def plane_y(lat: Column) -> Column:
    return F.radians(lat) * F.lit(_M_PER_RAD)


def plane_x_value(lng: float) -> float:
    return math.radians(lng) * _M_PER_RAD * _COS0


def plane_y_value(lat: float) -> float:
    return math.radians(lat) * _M_PER_RAD


def pack_cell(res: int | Column, q: Column, r: Column) -> Column:
    res_c = F.lit(res) if isinstance(res, int) else res
    return (
        F.shiftleft(res_c.cast("long"), 56)
        + F.shiftleft((q + F.lit(_OFFSET)).cast("long"), 28)
        + (r + F.lit(_OFFSET)).cast("long")
    )


def cell_res(cell: Column | str) -> Column:
    return F.shiftright(_c(cell), 56).cast("int")


def cell_q(cell: Column | str) -> Column:
    return (F.shiftright(_c(cell), 28).bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(_OFFSET)).cast("long")


def cell_r(cell: Column | str) -> Column:
    return (_c(cell).bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(_OFFSET)).cast("long")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps expression trees small)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def point_cell(lat: Column | str, lng: Column | str, res: int) -> Column:
    """Id of the hexagon containing the point (nearest centre, cube rounding)."""
    s = edge_m(res)
    lat, lng = _c(lat), _c(lng)
    x, y = plane_x(lng), plane_y(lat)
    frac = F.struct(((F.lit(_SQRT3 / 3.0) * x - F.lit(1.0 / 3.0) * y) / F.lit(s)).alias("q"),
                    ((F.lit(2.0 / 3.0) * y) / F.lit(s)).alias("r"))

    def rounded(f: Column) -> Column:
        fq, fr = f["q"], f["r"]
        fs = -fq - fr
        rq, rr, rs = F.rint(fq), F.rint(fr), F.rint(fs)
        dq, dr, ds = F.abs(rq - fq), F.abs(rr - fr), F.abs(rs - fs)
        q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
        r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
        return pack_cell(res, q.cast("long"), r.cast("long"))

    return F.when(lat.isNotNull() & lng.isNotNull(), _let(frac, rounded))


def cell_center(cell: Column | str) -> tuple[Column, Column]:
    """(lat, lng) in degrees of a cell's centre; the resolution is read from the id."""
    edges = [edge_m(k) for k in range(16)]

    def centre(c: Column) -> Column:
        s = F.element_at(F.array(*[F.lit(e) for e in edges]), cell_res(c) + 1)
        q, r = cell_q(c).cast("double"), cell_r(c).cast("double")
        x = s * F.lit(_SQRT3) * (q + r / 2)
        y = s * F.lit(1.5) * r
        return F.struct(F.degrees(y / F.lit(_M_PER_RAD)).alias("lat"),
                        F.degrees(x / F.lit(_M_PER_RAD * _COS0)).alias("lng"))

    p = F.when(_c(cell).isNotNull(), _let(_c(cell), centre))
    return p["lat"], p["lng"]


# Axial offsets of the six neighbours.
_DIRS = [(1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)]


def ring_offsets(k: int) -> list[tuple[int, int, int]]:
    """(dq, dr, distance) for every cell within k steps (3k(k+1)+1 entries)."""
    out = [(0, 0, 0)]
    for d in range(1, k + 1):
        q, r = -d, d  # start at direction 4 scaled by d
        for dq, dr in _DIRS:
            for _ in range(d):
                out.append((q, r, d))
                q, r = q + dq, r + dr
    return out


def kring_offsets_column(k: int) -> Column:
    """Literal array of struct(dq, dr, dist) for a k-ring."""
    return F.array(*[
        F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr"), F.lit(d).alias("dist"))
        for dq, dr, d in ring_offsets(k)
    ])


def neighbour_cell(cell: Column, dq: Column, dr: Column) -> Column:
    return pack_cell(cell_res(cell), cell_q(cell) + dq, cell_r(cell) + dr)


def cells_in_box(min_lat: Column, min_lng: Column, max_lat: Column, max_lng: Column,
                 res: int, margin_m: float = 0.0) -> Column:
    """Array of ids of all cells whose centre lies in the box grown by ``margin_m``.

    With ``margin_m`` at least the circumradius (the edge length), the set
    covers every cell that any point of the box can fall in: a point's cell
    centre is never further than one edge length from it.
    """
    s = edge_m(res)
    x0 = plane_x(min_lng) - F.lit(margin_m)
    x1 = plane_x(max_lng) + F.lit(margin_m)
    y0 = plane_y(min_lat) - F.lit(margin_m)
    y1 = plane_y(max_lat) + F.lit(margin_m)
    r0 = F.ceil(y0 / F.lit(1.5 * s)).cast("long")
    r1 = F.floor(y1 / F.lit(1.5 * s)).cast("long")
    rows = F.sequence(r0, r1)

    def row_cells(r: Column) -> Column:
        qa = F.ceil(x0 / F.lit(_SQRT3 * s) - r.cast("double") / 2).cast("long")
        qb = F.floor(x1 / F.lit(_SQRT3 * s) - r.cast("double") / 2).cast("long")
        return F.when(qa <= qb, F.transform(F.sequence(qa, qb), lambda q: pack_cell(res, q, r))) \
            .otherwise(F.array().cast("array<long>"))

    return F.when(r0 <= r1, F.flatten(F.transform(rows, row_cells))).otherwise(F.array().cast("array<long>"))


def box_cell_count(min_lat: float, min_lng: float, max_lat: float, max_lng: float,
                   res: int, margin_m: float = 0.0) -> int:
    """Python twin of ``cells_in_box`` giving only the count (for sizing)."""
    s = edge_m(res)
    x0, x1 = plane_x_value(min_lng) - margin_m, plane_x_value(max_lng) + margin_m
    y0, y1 = plane_y_value(min_lat) - margin_m, plane_y_value(max_lat) + margin_m
    total = 0
    for r in range(math.ceil(y0 / (1.5 * s)), math.floor(y1 / (1.5 * s)) + 1):
        qa = math.ceil(x0 / (_SQRT3 * s) - r / 2)
        qb = math.floor(x1 / (_SQRT3 * s) - r / 2)
        total += max(0, qb - qa + 1)
    return total


# ---------------------------------------------------------------- polygons

_EDGE_EPS = 1e-9  # degrees (about 0.1 mm): closer than this to an edge is "on" it


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.arrays_zip(
        F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    length = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
    eps = F.lit(_EDGE_EPS)
    return (
        (F.abs(cross) <= eps * F.greatest(length, F.lit(1e-300)))
        & (px >= F.least(ax, bx) - eps) & (px <= F.greatest(ax, bx) + eps)
        & (py >= F.least(ay, by) - eps) & (py <= F.greatest(ay, by) + eps)
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    straddles = (ay > py) != (by > py)
    x_at = (bx - ax) * (py - ay) / F.when(by != ay, by - ay).otherwise(F.lit(1.0)) + ax
    return straddles & (px < x_at)


def geometry_edges(geom: Column | str) -> Column:
    """Edges per ring, shaped like the geometry: parts > rings > struct(a, b)."""
    return F.transform(_c(geom), lambda part: F.transform(part, _ring_edges))


def _edges_on(edges: Column, px: Column, py: Column) -> Column:
    return F.exists(edges, lambda e: _on_edge(e, px, py))


def _edges_odd(edges: Column, px: Column, py: Column) -> Column:
    return (F.size(F.filter(edges, lambda e: _crosses(e, px, py))) % 2) == 1


def ring_on_boundary(ring: Column, px: Column, py: Column) -> Column:
    return _edges_on(_ring_edges(ring), px, py)


def ring_parity_inside(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test; meaningless for points on the ring, which callers check first."""
    return _edges_odd(_ring_edges(ring), px, py)


def edges_cover(edges: Column | str, px: Column | str, py: Column | str) -> Column:
    """``polygon_covers`` over precomputed ``geometry_edges`` (no per-test array building)."""
    edges, px, py = _c(edges), _c(px), _c(py)

    def part_ok(part: Column) -> Column:
        outline = part[0]
        holes = F.slice(part, 2, F.size(part) - 1)
        return ((_edges_on(outline, px, py) | _edges_odd(outline, px, py))
                & F.forall(holes, lambda h: _edges_on(h, px, py) | ~_edges_odd(h, px, py)))

    return F.exists(edges, part_ok)


def edges_contain_strict(edges: Column | str, px: Column | str, py: Column | str) -> Column:
    """``polygon_contains_strict`` over precomputed ``geometry_edges``."""
    edges, px, py = _c(edges), _c(px), _c(py)

    def part_ok(part: Column) -> Column:
        outline = part[0]
        holes = F.slice(part, 2, F.size(part) - 1)
        return ((~_edges_on(outline, px, py) & _edges_odd(outline, px, py))
                & F.forall(holes, lambda h: ~_edges_on(h, px, py) & ~_edges_odd(h, px, py)))

    return F.exists(edges, part_ok)


def polygon_covers(geom: Column | str, px: Column | str, py: Column | str) -> Column:
    """Point inside or on the boundary (outline of some part, not strictly inside its holes)."""
    geom, px, py = _c(geom), _c(px), _c(py)

    def part_ok(part: Column) -> Column:
        outline = part[0]
        holes = F.slice(part, 2, F.size(part) - 1)
        in_outline = ring_on_boundary(outline, px, py) | ring_parity_inside(outline, px, py)
        not_in_hole = F.forall(
            holes, lambda h: ring_on_boundary(h, px, py) | ~ring_parity_inside(h, px, py))
        return in_outline & not_in_hole

    return F.exists(geom, part_ok)


def polygon_contains_strict(geom: Column | str, px: Column | str, py: Column | str) -> Column:
    """Point strictly inside: inside an outline, outside its holes, on no edge."""
    geom, px, py = _c(geom), _c(px), _c(py)

    def part_ok(part: Column) -> Column:
        outline = part[0]
        holes = F.slice(part, 2, F.size(part) - 1)
        inside = ~ring_on_boundary(outline, px, py) & ring_parity_inside(outline, px, py)
        clear = F.forall(
            holes, lambda h: ~ring_on_boundary(h, px, py) & ~ring_parity_inside(h, px, py))
        return inside & clear

    return F.exists(geom, part_ok)


def geometry_vertices(geom: Column | str) -> Column:
    """All vertices of all parts and rings as one flat array."""
    return F.flatten(F.flatten(_c(geom)))


def geometry_bounds(geom: Column | str) -> dict[str, Column]:
    v = geometry_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {
        "min_lng": F.array_min(xs), "min_lat": F.array_min(ys),
        "max_lng": F.array_max(xs), "max_lat": F.array_max(ys),
    }


def scanline_fill(part: Column, res: int) -> Column:
    """Ids of cells whose centre lies inside one polygon part (outline minus holes).

    Centres sit on horizontal rows (y = 1.5 * s * r).  For each row that
    crosses the part, the crossings of that latitude with all of the part's
    rings are sorted and paired into inside spans (even-odd rule), and the
    centres falling in each span follow from a closed-form q range.  The
    cost is per row and edge, not per cell, so large polygons fill cheaply.
    """
    s = edge_m(res)
    verts = F.flatten(part)
    ys = F.transform(verts, lambda p: p["y"])
    y0, y1 = plane_y(F.array_min(ys)), plane_y(F.array_max(ys))
    r0 = F.ceil(y0 / F.lit(1.5 * s)).cast("long")
    r1 = F.floor(y1 / F.lit(1.5 * s)).cast("long")
    edges = F.flatten(F.transform(part, lambda ring: F.arrays_zip(
        F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))))

    def row(r: Column) -> Column:
        lat = F.degrees(r.cast("double") * F.lit(1.5 * s) / F.lit(_M_PER_RAD))
        cross = F.filter(edges, lambda e: (e["a"]["y"] > lat) != (e["b"]["y"] > lat))
        xs = F.array_sort(F.transform(cross, lambda e: plane_x(
            (e["b"]["x"] - e["a"]["x"]) * (lat - e["a"]["y"]) / (e["b"]["y"] - e["a"]["y"]) + e["a"]["x"])))
        n_spans = (F.size(xs) / 2).cast("int")

        def span(i: Column) -> Column:
            xa, xb = F.element_at(xs, 2 * i + 1), F.element_at(xs, 2 * i + 2)
            qa = F.ceil(xa / F.lit(_SQRT3 * s) - r.cast("double") / 2).cast("long")
            qb = F.floor(xb / F.lit(_SQRT3 * s) - r.cast("double") / 2).cast("long")
            return F.when(qa <= qb, F.transform(F.sequence(qa, qb), lambda q: pack_cell(res, q, r))) \
                .otherwise(F.array().cast("array<long>"))

        return F.when(n_spans > 0, F.flatten(F.transform(F.sequence(F.lit(0), n_spans - 1), span))) \
            .otherwise(F.array().cast("array<long>"))

    return F.when(r0 <= r1, F.flatten(F.transform(F.sequence(r0, r1), row))).otherwise(F.array().cast("array<long>"))
