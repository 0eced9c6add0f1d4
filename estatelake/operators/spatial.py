"""Spatial joins expressed as equi-joins on grid cells.

A bare spatial predicate gives Spark nothing to hash or sort on, so it
plans a nested loop.  Every join here first maps both sides to cell ids,
equi-joins on the id (a shuffle or, when adaptive execution measures one
side small, a broadcast), and only then runs the exact test on pairs that
the cells leave open.

Point-in-polygon ("cover" indexing)
    Each polygon is indexed by every hex cell whose centre lies within one
    edge length of its bounding box, at the finest of resolutions 9, 8, 6
    that keeps the count under a budget.  Each point carries its own cell at
    each of those resolutions.  A point inside a polygon's box always falls
    in one of the polygon's cells, so the join loses no match however thin
    the polygon is, and since a point has exactly one cell per resolution no
    pair is produced twice.  A cell without an edge is wholly inside or gone;
    the others carry only the edges that can decide about their points, so a
    large polygon is many small keys and is never joined by its id.

Points within a radius
    Sites are bucketed on a latitude/longitude grid whose cells are at
    least the radius wide and copied into the 3 x 3 block around their
    bucket; a point then looks in its own bucket, which provably holds every
    site within the radius (the longitude width uses the exact spherical
    bound), and the haversine distance decides.

Nearest site without a cap
    The radius join runs at growing radii; a point is resolved at the first
    radius at which it has any candidate (then its nearest candidate is its
    true nearest), and only unresolved points go on to the next radius.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.functions.projection import vertex_to_degrees

JOIN_RESOLUTIONS = (9, 8, 6)
COVER_CELL_BUDGET = 256
DEFAULT_MAX_ABS_LAT = 60.0


# ------------------------------------------------------------ features

def with_edges(features_deg: DataFrame) -> DataFrame:
    """Add ``edges`` (per ring, shaped like the geometry) so point tests reuse them."""
    return features_deg.withColumn("edges", geo.geometry_edges("geometry"))


def to_degrees(map_areas: DataFrame) -> DataFrame:
    """Replace ``geometry`` by its vertices in (lng, lat) degrees, whatever the CRS."""
    crs = F.col("crs")

    def vertex(v):
        lng, lat = vertex_to_degrees(crs, v["x"], v["y"])
        return F.struct(lng.alias("x"), lat.alias("y"))

    geom = F.transform("geometry", lambda part: F.transform(
        part, lambda ring: F.transform(ring, vertex)))
    return map_areas.withColumn("geometry", geom)


def reprojected_vertices(map_areas: DataFrame) -> DataFrame:
    """One row per vertex with 0-based part/ring/vertex positions, in degrees."""
    d = to_degrees(map_areas).select("feature_id", "geometry")
    return (
        d.select("feature_id", F.posexplode("geometry").alias("part_no", "part"))
        .select("feature_id", "part_no", F.posexplode("part").alias("ring_no", "ring"))
        .select("feature_id", "part_no", "ring_no", F.posexplode("ring").alias("vertex_no", "v"))
        .select("feature_id", F.col("part_no").cast("int"), F.col("ring_no").cast("int"),
                F.col("vertex_no").cast("int"),
                F.col("v.x").alias("lng"), F.col("v.y").alias("lat"))
    )


def with_bounds(features: DataFrame) -> DataFrame:
    b = geo.geometry_bounds("geometry")
    return features.select("*", *[c.alias(k) for k, c in b.items()])


def envelopes(map_areas: DataFrame) -> DataFrame:
    """Bounding box in degrees of every feature (all parts and rings)."""
    return with_bounds(to_degrees(map_areas)).select(
        "feature_id", "min_lng", "min_lat", "max_lng", "max_lat")


def _approx_cells(res: int):
    s = geo.edge_m(res)
    dy = geo.plane_y(F.col("max_lat")) - geo.plane_y(F.col("min_lat")) + 2 * s
    dx = geo.plane_x(F.col("max_lng")) - geo.plane_x(F.col("min_lng")) + 2 * s
    return (dy / (1.5 * s) + 1) * (dx / (math.sqrt(3) * s) + 1)


def _cover(budget: int):
    """The ids of the cells that cover a feature's box, at the finest resolution within ``budget`` cells."""
    args = [F.col("min_lat"), F.col("min_lng"), F.col("max_lat"), F.col("max_lng")]
    cells = {r: geo.cells_in_box(*args, res=r, margin_m=geo.edge_m(r) * 1.001) for r in JOIN_RESOLUTIONS}
    return F.when(_approx_cells(9) <= budget, cells[9]).when(_approx_cells(8) <= budget, cells[8]).otherwise(cells[6])


def cover_cells(bounded: DataFrame, budget: int = COVER_CELL_BUDGET) -> DataFrame:
    """(feature_id, cell) index rows for features with bounds columns.

    The resolution is picked per feature: the finest in 9, 8, 6 whose cover
    stays within ``budget`` cells (6 otherwise), so index size tracks the
    number of features rather than their area.
    """
    return bounded.select("feature_id", F.explode(_cover(budget)).alias("cell"))


def clipped_cells(features: DataFrame, keep: tuple[str, ...] = (), budget: int = COVER_CELL_BUDGET) -> DataFrame:
    """(feature_id, cell, whole, edges, keep): features cut into cells, so a large one is many keys.

    ``whole`` marks cells without an edge that lie inside; their points need no further test.
    Other cells hold the edges that can decide about a point in them: those level with the
    cell, from its left side on to the right, where the test's ray runs.  Cells outside are left out.
    """
    edges = F.col("edges") if "edges" in features.columns else geo.geometry_edges("geometry")
    half = F.array(*[F.lit(geo.edge_m(r) * 1.001) for r in range(max(JOIN_RESOLUTIONS) + 1)])
    half_of = lambda cell: F.element_at(half, geo.cell_res(cell) + 1)
    clip = lambda wanted: F.transform("edges", lambda part: F.transform(part, lambda ring: F.filter(ring, wanted)))
    span = lambda e, axis: (F.least(e["a"][axis], e["b"][axis]), F.greatest(e["a"][axis], e["b"][axis]))
    # Rows of cells first: each row clips the edges once, and its cells look only at those left.
    rows = (with_bounds(features.select("feature_id", "geometry", edges.alias("edges"), *keep)).withColumn("cells", _cover(budget))
            .withColumn("row", F.explode(F.array_distinct(F.transform("cells", geo.cell_r))))
            .withColumn("cells", F.filter("cells", lambda c: geo.cell_r(c) == F.col("row"))))
    high = half_of(F.col("cells")[0]) / geo.plane_y_value(1.0)
    rows = rows.withColumns({"lat": geo.cell_center(F.col("cells")[0])[0], "high": high})
    level = lambda e: (span(e, "y")[1] >= F.col("lat") - F.col("high")) & (span(e, "y")[0] <= F.col("lat") + F.col("high"))
    cells = rows.select("feature_id", *keep, "lat", clip(level).alias("edges"), F.explode("cells").alias("cell"))
    cells = cells.withColumns({"lng": geo.cell_center("cell")[1], "wide": half_of("cell") / geo.plane_x_value(1.0)})
    touched = F.exists("edges", lambda part: F.exists(part, lambda ring: F.exists(
        ring, lambda e: (span(e, "x")[0] <= F.col("lng") + F.col("wide")) & (span(e, "x")[1] >= F.col("lng") - F.col("wide")))))
    onward = clip(lambda e: span(e, "x")[1] >= F.col("lng") - F.col("wide"))
    return (cells.withColumn("whole", ~touched).where(~F.col("whole") | geo.edges_cover("edges", "lng", "lat"))
            .select("feature_id", "cell", "whole", F.when(~F.col("whole"), onward).alias("edges"), *keep))


def point_join_cells(points: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Points with one row per join resolution and the point's cell there."""
    cells = F.array(*[geo.point_cell(lat, lng, r) for r in JOIN_RESOLUTIONS])
    return points.withColumn("cell", F.explode(cells))


def join_points_polygons(points: DataFrame, features: DataFrame, predicate: str = "covers",
                         id_col: str = "property_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (point id, feature) where the point lies in the feature.

    ``points`` has ``id_col``, ``lat``, ``lng``; ``features`` has
    ``feature_id`` and ``geometry`` in degrees plus any columns named in
    ``keep``, or is the result of ``clipped_cells``.  ``predicate`` is ``covers`` (boundary counts as inside) or
    ``contains`` (strictly inside).  Returns ``id_col``, ``feature_id`` and
    ``keep``.
    """
    pts = point_join_cells(
        points.select(id_col, "lat", "lng").filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()))
    test = (geo.edges_cover if predicate == "covers" else geo.edges_contain_strict)("edges", "lng", "lat")
    cells = features if "whole" in features.columns else clipped_cells(features, keep)
    return (pts.join(cells, "cell").filter(F.col("whole") | test)
            .select(id_col, "feature_id", *keep))


# ------------------------------------------------------------ radius / nearest

def _bucket_sizes(radius_m: float, max_abs_lat: float) -> tuple[float, float]:
    dlat = geo.degrees_lat_for_m(radius_m) * 1.001
    half = math.sin(radius_m / (2 * geo.EARTH_RADIUS_M)) / math.cos(math.radians(max_abs_lat))
    dlng = 360.0 if half >= 1 else math.degrees(2 * math.asin(half)) * 1.001
    return dlat, min(dlng, 360.0)


def within_radius(points: DataFrame, sites: DataFrame, radius_m: float,
                  point_id: str, site_cols: tuple[str, ...],
                  max_abs_lat: float = DEFAULT_MAX_ABS_LAT) -> DataFrame:
    """All (point, site) pairs with haversine distance <= radius_m.

    ``points`` has ``point_id``, ``lat``, ``lng``; ``sites`` has ``lat``,
    ``lng`` and ``site_cols``.  Output: point_id, site_cols, distance_m.
    Exact for points within ``max_abs_lat`` degrees of the equator.
    """
    dlat, dlng = _bucket_sizes(radius_m, max_abs_lat)
    column = lambda lng: F.floor(F.col(lng) / dlng).cast("long") if dlng < 360.0 else F.lit(0).cast("long")
    # the site side (reference data, usually far smaller) is copied into its
    # 3 x 3 neighbouring buckets; each point looks in its own bucket only
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                        for a in (-1, 0, 1) for b in ((-1, 0, 1) if dlng < 360.0 else (0,))])
    s = (
        sites.select(*site_cols, F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
        .filter(F.col("_slat").isNotNull() & F.col("_slng").isNotNull())
        .select("*", F.explode(offsets).alias("_o"))
        .select(*site_cols, "_slat", "_slng",
                (F.floor(F.col("_slat") / dlat).cast("long") + F.col("_o.a")).alias("_bi"),
                (column("_slng") + F.col("_o.b")).alias("_bj"))
    )
    p = (
        points.select(point_id, F.col("lat").alias("_plat"), F.col("lng").alias("_plng"))
        .filter(F.col("_plat").isNotNull() & F.col("_plng").isNotNull())
        .select(point_id, "_plat", "_plng",
                F.floor(F.col("_plat") / dlat).cast("long").alias("_bi"),
                column("_plng").alias("_bj"))
    )
    d = geo.haversine_m("_plat", "_plng", "_slat", "_slng")
    return (
        p.join(s, ["_bi", "_bj"])
        .select(point_id, *site_cols, d.alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )


# The last radius reaches every place on the sphere.
NEAREST_RADII_M = (2_000.0, 8_000.0, 32_000.0, 128_000.0, 1_024_000.0, 4_096_000.0, 1.001 * math.pi * geo.EARTH_RADIUS_M)


def nearest_site(points: DataFrame, sites: DataFrame, point_id: str, site_id: str,
                 radii: tuple[float, ...] = NEAREST_RADII_M,
                 max_abs_lat: float = DEFAULT_MAX_ABS_LAT) -> DataFrame:
    """Nearest site per point (ties to the smaller site id), with no distance cap.
    Output: point_id, site_id, distance_m.

    Each round's result is checkpointed to the shared checkpoint folder, so
    the unresolved set of the next round is planned against stored rows
    rather than re-deriving every earlier round, and the search stops as
    soon as every point is resolved.
    """
    remaining = points.select(point_id, "lat", "lng").filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull())
    found = []
    for i, r in enumerate(radii):
        pairs = within_radius(remaining, sites, r, point_id, (site_id,), max_abs_lat)
        best = (
            pairs.groupBy(point_id)
            .agg(F.min(F.struct("distance_m", site_id)).alias("_b"))
            .select(point_id, F.col(f"_b.{site_id}").alias(site_id), F.col("_b.distance_m").alias("distance_m"))
        ).checkpoint()
        found.append(best)
        if i == len(radii) - 1:
            break
        remaining = remaining.join(best.select(point_id), point_id, "left_anti").checkpoint()
        if remaining.isEmpty():
            break
    out = found[0]
    for b in found[1:]:
        out = out.unionByName(b)
    return out


def nearest_k_within(points: DataFrame, sites: DataFrame, radius_m: float, k: int,
                     point_id: str, site_cols: tuple[str, ...], order: tuple[str, ...],
                     rank_col: str = "site_rank") -> DataFrame:
    """Up to k nearest sites within radius per point, ranked by distance then ``order``."""
    pairs = within_radius(points, sites, radius_m, point_id, site_cols)
    w = Window.partitionBy(point_id).orderBy("distance_m", *order)
    return (pairs.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


# The finest search radius is the wanted one halved this many times.
HALVINGS = 12


def nearest_others_within(points: DataFrame, sites: DataFrame, radius_m: float, n: int, point_id: str, owner_id: str,
                          site_cols: tuple[str, ...], order: tuple[Column, ...], same: tuple[str, ...] = (),
                          max_abs_lat: float = DEFAULT_MAX_ABS_LAT) -> DataFrame:
    """The ``n`` nearest sites within ``radius_m`` of each point, ties by ``order``: point_id, site_cols, distance_m.

    Sites must equal the point in the ``same`` columns and belong to another owner.  Where
    sites are dense the search starts at a small radius, chosen by how many there are around;
    only points that find fewer than ``n`` go on to a radius four times as large.  So the
    pairs follow the number of points, not points times sites.
    """
    sizes = [_bucket_sizes(radius_m / 2**k, max_abs_lat) for k in range(HALVINGS + 1)]
    high, wide = (F.array(*[F.lit(size[axis]) for size in sizes]) for axis in (0, 1))
    # Cells are two radii wide, so a radius reaches into one neighbour at most on each axis.
    cell = lambda x, reach: F.floor(x / (2 * reach)).cast("long")
    cells_at = lambda level: (cell(F.col("lat"), F.element_at(high, level + 1)), cell(F.col("lng"), F.element_at(wide, level + 1)))

    def reached(rows: DataFrame, level: Column, i: str, j: str) -> DataFrame:
        around = lambda x, reach: F.explode(F.sequence(cell(x - reach, reach), cell(x + reach, reach)))
        return (rows.withColumn(i, around(F.col("lat"), F.element_at(high, level + 1)))
                .withColumn(j, around(F.col("lng"), F.element_at(wide, level + 1))))

    # Of the sites at one place, the first n of each owner and then the first 2n can count: a point leaves out one owner.
    at_place = lambda *owner: F.row_number().over(Window.partitionBy(*same, "lat", "lng", *owner).orderBy(*order))
    i0, j0 = cells_at(F.lit(0))
    sites = (sites.select(*same, "lat", "lng", owner_id, *site_cols).dropna(subset=[*same, "lat", "lng"]).repartition(*same, "lat", "lng")
             .withColumn("place", at_place(owner_id)).where(F.col("place") <= n)
             .withColumn("place", at_place()).where(F.col("place") <= 2 * n).drop("place")
             .withColumns({"i0": i0, "j0": j0}).checkpoint())
    around = sites.groupBy(*same, "i0", "j0").agg(F.count("*").alias("around"))
    level = F.floor(F.log(F.col("around") / (4 * n)) / math.log(4)).cast("int")
    left = (points.select(point_id, *same, "lat", "lng").dropna(subset=[*same, "lat", "lng"]).withColumns({"i0": i0, "j0": j0})
            .join(around, [*same, "i0", "j0"], "left").withColumn("level", F.greatest(F.lit(0), F.least(F.lit(HALVINGS), level)))
            .select(point_id, *same, "lat", "lng", "level").checkpoint())
    found = []
    while True:
        levels = reached(left, F.lit(0), "i0", "j0").select(*same, "i0", "j0", "level").distinct()
        i, j = cells_at(F.col("level"))
        near = sites.join(levels, [*same, "i0", "j0"]).withColumns({"i": i, "j": j}).drop("i0", "j0").withColumnsRenamed({"lat": "_slat", "lng": "_slng"})
        looks = reached(left, F.col("level"), "i", "j").withColumnsRenamed({"lat": "_plat", "lng": "_plng"})
        nearest = Window.partitionBy(point_id).orderBy("distance_m", *order)
        best = (looks.join(near, [*same, "level", "i", "j"]).where(F.col(point_id) != F.col(owner_id))
                .select(point_id, "level", *site_cols, geo.haversine_m("_plat", "_plng", "_slat", "_slng").alias("distance_m"))
                .where(F.col("distance_m") <= radius_m / F.pow(F.lit(2.0), "level"))
                .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= n)
                .withColumn("n_found", F.count("*").over(Window.partitionBy(point_id))).checkpoint())
        found.append(best.where((F.col("n_found") == n) | (F.col("level") == 0)).select(point_id, *site_cols, "distance_m"))
        left = (left.where("level > 0").join(best.where(F.col("place") == n).select(point_id), point_id, "left_anti")
                .withColumn("level", F.greatest(F.lit(0), F.col("level") - 2)).checkpoint())
        if left.isEmpty():
            return reduce(DataFrame.union, found)


# ------------------------------------------------------------ representative points

def _part_spans(part, frac: float):
    """Widest inside span of a horizontal line through one part at ``frac`` of its height."""
    verts = F.flatten(part)
    ys = F.transform(verts, lambda p: p["y"])
    y = F.array_min(ys) + (F.array_max(ys) - F.array_min(ys)) * F.lit(frac)
    edges = F.flatten(F.transform(part, lambda ring: F.arrays_zip(
        F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))))
    straddling = F.filter(edges, lambda e: (e["a"]["y"] > y) != (e["b"]["y"] > y))
    xs = F.array_sort(F.transform(straddling, lambda e: (
        e["b"]["x"] - e["a"]["x"]) * (y - e["a"]["y"]) / (e["b"]["y"] - e["a"]["y"]) + e["a"]["x"]))
    n_spans = (F.size(xs) / 2).cast("int")
    spans = F.transform(F.sequence(F.lit(0), n_spans - 1), lambda i: F.struct(
        (F.element_at(xs, 2 * i + 2) - F.element_at(xs, 2 * i + 1)).alias("width"),
        ((F.element_at(xs, 2 * i + 2) + F.element_at(xs, 2 * i + 1)) / 2).alias("x"),
        y.alias("y")))
    return F.when(n_spans > 0, F.array_max(spans))


SCANLINE_FRACTIONS = (0.5, 0.37, 0.63, 0.21, 0.79)


def representative_points(features: DataFrame, key: str) -> DataFrame:
    """A point strictly inside the area formed by all features sharing ``key``.

    For every part of every feature, horizontal scan lines at a few heights
    are cut by all of the part's rings (outline and holes); the even-odd
    rule pairs the sorted crossings into inside spans, and the midpoint of
    the widest span is a candidate.  Candidates are checked with the strict
    containment test and the widest surviving span wins per key.  Unlike a
    centroid this never falls outside U-shaped or multi-part areas.
    """
    parts = features.select(key, "geometry", F.posexplode("geometry").alias("_pn", "_part"))
    cands = parts.select(key, "geometry", F.explode(F.array(*[
        _part_spans(F.col("_part"), f) for f in SCANLINE_FRACTIONS])).alias("_s"))
    ok = cands.filter(F.col("_s").isNotNull() & (F.col("_s.width") > 0)).filter(
        geo.polygon_contains_strict("geometry", F.col("_s.x"), F.col("_s.y")))
    return (
        ok.groupBy(key).agg(F.max(F.struct(F.col("_s.width"), F.col("_s.x"), F.col("_s.y"))).alias("_b"))
        .select(key, F.col("_b.x").alias("rep_lng"), F.col("_b.y").alias("rep_lat"))
    )
