"""Hex-cell operators: point cells, polygon fill, k-rings, centres, fallback flags,
the ring-growing nearest search, and
cell-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.operators import spatial

RESOLUTIONS = (6, 8, 9)
FALLBACK_MAX_CELLS = 3


def point_cells(points: DataFrame, id_col: str, kind: str, resolutions=RESOLUTIONS) -> DataFrame:
    """(kind, id, lat, lng, cell_r6, cell_r8, cell_r9) for points."""
    return points.select(F.lit(kind).alias("point_kind"), F.col(id_col).cast("long").alias("point_id"),
                         "lat", "lng",
                         *[geo.point_cell("lat", "lng", r).alias(f"cell_r{r}") for r in resolutions])


def polyfill(features_deg: DataFrame, res: int) -> DataFrame:
    """One row per (feature, cell) whose centre the polygon contains; a polygon
    that covers no centre keeps one row with a NULL cell (so it is never lost)."""
    parts = features_deg.select("feature_id", "layer", F.explode("geometry").alias("part"))
    filled = parts.select("feature_id", "layer", F.explode(geo.scanline_fill(F.col("part"), res)).alias("cell"))
    inside = filled.dropDuplicates(["feature_id", "cell"])
    empty = features_deg.select("feature_id", "layer").join(
        inside.select("feature_id").distinct(), "feature_id", "left_anti").withColumn("cell", F.lit(None).cast("long"))
    return inside.unionByName(empty).withColumn("res", F.lit(res))


def fallback_flags(filled: DataFrame, threshold: int = FALLBACK_MAX_CELLS) -> DataFrame:
    """Filled-cell count per polygon, flagged at or below ``threshold`` for the box-only join."""
    return filled.groupBy("feature_id", "layer").agg(F.count("cell").alias("n_cells")).withColumn(
        "needs_fallback", F.col("n_cells") <= threshold)


def kring(points: DataFrame, id_col: str, res: int, k: int) -> DataFrame:
    """Every cell within k steps of each point's cell, with its step distance."""
    c = points.select(id_col, geo.point_cell("lat", "lng", res).alias("cell")).filter(F.col("cell").isNotNull())
    return c.select(id_col, "cell", F.explode(geo.kring_offsets_column(k)).alias("o")).select(
        id_col, F.col("cell").alias("center_cell"),
        geo.neighbour_cell(F.col("cell"), F.col("o.dq"), F.col("o.dr")).alias("cell"),
        F.col("o.dist").alias("ring"))


def cell_centers(cells: DataFrame, cell_col: str = "cell") -> DataFrame:
    lat, lng = geo.cell_center(cell_col)
    return cells.select(cell_col, geo.cell_res(cell_col).alias("res"), lat.alias("center_lat"),
                        lng.alias("center_lng"))


def knn_adaptive(points: DataFrame, sites: DataFrame, id_col: str, site_id: str, res: int = 9,
                 max_k: int = 10, n: int = 3, max_m: float = 2000.0) -> DataFrame:
    """Ring-growing nearest search on the hex grid.

    Sites are keyed by their cell; each point probes rings 0..max_k around
    its own cell in a single join, keeps the candidates of the first ring
    that has any (``min`` over a window), and returns up to ``n`` of them
    by distance within ``max_m``.  Points with no candidate get one row
    with NULL site and reason ``no_site_within_range``.
    """
    s = sites.select(site_id, F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"),
                     geo.point_cell("lat", "lng", res).alias("cell"))
    rings = kring(points.select(id_col, "lat", "lng"), id_col, res, max_k)
    p = points.select(id_col, "lat", "lng")
    cand = (rings.join(s, "cell").join(p, id_col)
            .withColumn("distance_m", geo.haversine_m("lat", "lng", "s_lat", "s_lng"))
            .filter(F.col("distance_m") <= max_m))
    w_first = Window.partitionBy(id_col)
    first = cand.withColumn("_first", F.min("ring").over(w_first)).filter(F.col("ring") == F.col("_first"))
    w = Window.partitionBy(id_col).orderBy("distance_m", site_id)
    top = first.withColumn("site_rank", F.row_number().over(w).cast("int")).filter(F.col("site_rank") <= n)
    out = top.select(id_col, "site_rank", site_id, "distance_m", F.col("ring").alias("stop_ring"))
    missing = p.select(id_col).join(out.select(id_col).distinct(), id_col, "left_anti").select(
        id_col, F.lit(None).cast("int").alias("site_rank"), F.lit(None).cast("long").alias(site_id),
        F.lit(None).cast("double").alias("distance_m"), F.lit(None).cast("int").alias("stop_ring"),
        F.lit("no_site_within_range").alias("reason"))
    return out.withColumn("reason", F.lit(None).cast("string")).unionByName(missing)


def price_heatmap(facts_with_point: DataFrame, res: int = 8) -> DataFrame:
    """Mean settled price per (cell, month, property type)."""
    return facts_with_point.groupBy(
        geo.point_cell("lat", "lng", res).alias("cell"), F.col("contract_month").alias("month"), "property_type"
    ).agg(F.count(F.lit(1)).alias("n_contracts"), F.avg("settled_price").alias("avg_settled_price"))


def cell_price_near_station(facts_with_point: DataFrame, res: int = 9, max_walk: int = 5) -> DataFrame:
    f = facts_with_point.filter(F.col("walk_minutes") <= max_walk)
    return f.groupBy(geo.point_cell("lat", "lng", res).alias("cell")).agg(
        F.count(F.lit(1)).alias("n_contracts"), F.avg("settled_price").alias("avg_settled_price"))


OFFICE_SEARCH_RADII_M = (50_000.0, 400_000.0, *spatial.NEAREST_RADII_M[-2:])


def office_coverage_gaps(inquiry_points: DataFrame, offices: DataFrame, res: int = 6, top: int | None = None) -> DataFrame:
    """Cells ranked by inquiry demand times distance from the nearest office; ``top`` keeps the first ones only.

    Without any office with coordinates, distance and score are null."""
    demand = inquiry_points.filter(F.col("lat").isNotNull()).groupBy(
        geo.point_cell("lat", "lng", res).alias("cell")).agg(F.count(F.lit(1)).alias("n_inquiries"))
    c_lat, c_lng = geo.cell_center("cell")
    centres = demand.select("cell", "n_inquiries", c_lat.alias("lat"), c_lng.alias("lng"))
    # offices are sparse (tens per region), so the search starts wide
    near = spatial.nearest_site(centres.select("cell", "lat", "lng"),
                                offices.filter(F.col("lat").isNotNull()).select("office_id", "lat", "lng"),
                                "cell", "office_id", radii=OFFICE_SEARCH_RADII_M)
    j = centres.join(near, "cell", "left").withColumn(
        "gap_score", F.col("n_inquiries") * F.col("distance_m") / 1000.0)
    w = Window.orderBy(F.col("gap_score").desc_nulls_first(), F.col("cell"))
    return (j.withColumn("gap_rank", F.row_number().over(w).cast("int")).filter(F.lit(top is None) | (F.col("gap_rank") <= (top or 0)))
            .select("gap_rank", "cell", F.col("lat").alias("center_lat"), F.col("lng").alias("center_lng"),
                    "n_inquiries", F.col("office_id").alias("nearest_office_id"),
                    F.col("distance_m").alias("nearest_office_m"), "gap_score"))
