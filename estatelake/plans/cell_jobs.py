"""Hex-cell jobs: point cells, fills, rings, centres, layers, heat maps and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.operators import cells, enrich, overlay, simplify, spatial
from estatelake.plans.lake import Lake
from estatelake.session import broadcast_if_small

JOIN_RES = 9


def geo_point_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cell ids at resolutions 6, 8 and 9 for properties, land-price sites, stations and POIs."""
    lk = Lake(spark, root)
    parts = [
        cells.point_cells(lk.properties, "property_id", "property"),
        cells.point_cells(enrich.landprice_sites(lk.t.land_prices), "landprice_id", "landprice"),
        cells.point_cells(lk.t.stations, "station_id", "station"),
        cells.point_cells(lk.t.poi_features, "poi_id", "poi"),
    ]
    return reduce(DataFrame.unionByName, parts)


def geo_polyfill(spark: SparkSession, root: str, res: int = JOIN_RES) -> DataFrame:
    return cells.polyfill(Lake(spark, root).features, res)


def geo_fallback_flags(spark: SparkSession, root: str, res: int = JOIN_RES,
                       threshold: int = cells.FALLBACK_MAX_CELLS) -> DataFrame:
    return cells.fallback_flags(cells.polyfill(Lake(spark, root).features, res), threshold)


def geo_kring(spark: SparkSession, root: str, res: int = JOIN_RES, k: int = 1) -> DataFrame:
    return cells.kring(Lake(spark, root).properties, "property_id", res, k)


def geo_cell_center(spark: SparkSession, root: str, res: int = 8) -> DataFrame:
    lk = Lake(spark, root)
    c = lk.properties.select(geo.point_cell("lat", "lng", res).alias("cell")).distinct()
    return cells.cell_centers(c)


def geo_simplify(spark: SparkSession, root: str, tolerance_deg: float = 1e-4) -> DataFrame:
    lk = Lake(spark, root)
    before = lk.features.select("feature_id", F.size(geo.geometry_vertices("geometry")).alias("n_vertices_before"))
    after = simplify.simplify(lk.features, tolerance_deg).select("feature_id", "layer", "geometry", "n_vertices")
    return after.join(before, "feature_id")


def geo_dissolve(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    admin = lk.features.filter(F.col("layer") == "admin").select("admin_code", "feature_id", "geometry")
    return overlay.dissolve(admin, "admin_code")


def geo_layers_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver map layers: per feature its degree bounds, join resolution, cell counts
    (centre fill and join cover), fallback flag and, for admin areas, the
    representative point of its municipality."""
    lk = Lake(spark, root)
    feats = spatial.with_bounds(lk.features)
    cover = spatial.cover_cells(feats).groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_cover_cells"))
    flags = cells.fallback_flags(cells.polyfill(lk.features, JOIN_RES))
    reps = enrich.admin_representative_points(lk.features)
    return (
        feats.select("feature_id", "layer", "crs", "admin_code", "min_lng", "min_lat", "max_lng", "max_lat")
        .join(cover, "feature_id", "left").join(flags.drop("layer"), "feature_id", "left")
        .join(broadcast_if_small(reps), "admin_code", "left")
    )


def landprice_knn_adaptive(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    sites = enrich.landprice_sites(lk.t.land_prices).withColumn(
        "site_key", F.col("landprice_id") * 2 + (F.col("source") == "L02").cast("long"))
    out = cells.knn_adaptive(lk.properties, sites.select("site_key", "lat", "lng"), "property_id", "site_key")
    return out.join(sites.select("site_key", "landprice_id", "source", "price_per_sqm"), "site_key", "left").select(
        "property_id", "site_rank", "landprice_id", "source", "price_per_sqm", "distance_m", "stop_ring",
        F.when(F.col("reason").isNotNull(), F.lit(enrich.NO_LANDPRICE_REASON)).alias("reason"))


def _facts_with_points(lk: Lake) -> DataFrame:
    return lk.facts(with_hazard=False, extra_property_cols=("lat", "lng", "walk_minutes"))


def mv_h3_price_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return cells.price_heatmap(_facts_with_points(Lake(spark, root)))


def cell_price_near_station(spark: SparkSession, root: str) -> DataFrame:
    return cells.cell_price_near_station(_facts_with_points(Lake(spark, root)))


def office_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    pts = lk.inquiries.select("property_id").join(lk.properties.select("property_id", "lat", "lng"), "property_id")
    return cells.office_coverage_gaps(pts, lk.offices)
