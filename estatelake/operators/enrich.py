"""Property enrichment from the map layers, land prices and stations.

Each layer is reduced to exactly one row per property before it meets the
property table, so overlapping polygons can never multiply property rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.functions.bands import SPECIAL_WARNING, WARNING
from estatelake.operators import spatial
from estatelake.session import broadcast_if_small

LANDPRICE_RADIUS_M = 2000.0
LANDPRICE_MAX_SITES = 3
NO_LANDPRICE_REASON = "no_landprice_within_2km"
WALK_M_PER_MIN = 80.0
MASK_CELL_RES = 8

LAYER_COLUMNS = ("layer", "zoning_name", "depth_class", "hazard_grade", "admin_code",
                 "mesh_code", "year", "population")


def property_points(properties: DataFrame) -> DataFrame:
    return properties.select("property_id", "lat", "lng")


def layer_matches(properties: DataFrame, features_deg: DataFrame, layers: list[str] | None = None,
                  predicate: str = "covers") -> DataFrame:
    """(property_id, feature_id, layer attributes) for every containing feature.

    Features may also come cut into cells, see ``spatial.clipped_cells``.
    """
    f = features_deg if layers is None else features_deg.filter(F.col("layer").isin(layers))
    return spatial.join_points_polygons(property_points(properties), f, predicate,
                                        "property_id", keep=LAYER_COLUMNS)


def _reduce_layers(matches: DataFrame, mesh_year: int) -> DataFrame:
    lay = F.col("layer")
    return matches.groupBy("property_id").agg(
        F.min(F.when(lay == "zoning", F.struct("feature_id", "zoning_name"))).alias("_z"),
        F.max(F.when(lay == "flood", F.col("depth_class"))).alias("flood_depth_class"),
        F.count(F.when(lay == "flood", F.lit(1))).alias("n_flood_polygons"),
        F.max(F.when((lay == "landslide") & (F.col("hazard_grade") == SPECIAL_WARNING), F.lit(2))
              .when((lay == "landslide") & (F.col("hazard_grade") == WARNING), F.lit(1))).alias("_ls"),
        F.min(F.when(lay == "admin", F.col("admin_code"))).alias("admin_code"),
        F.min(F.when((lay == "pop_mesh") & (F.col("year") == mesh_year),
                     F.struct(F.col("mesh_code").isNull().alias("_nul"), "mesh_code", "population"))).alias("_m"),
    ).select(
        "property_id",
        F.col("_z.feature_id").alias("zoning_feature_id"), F.col("_z.zoning_name").alias("zoning_name"),
        "flood_depth_class", "n_flood_polygons",
        F.when(F.col("_ls") == 2, F.lit(SPECIAL_WARNING)).when(F.col("_ls") == 1, F.lit(WARNING))
        .alias("landslide_hazard_grade"),
        "admin_code",
        F.col("_m.mesh_code").alias("mesh_code"), F.col("_m.population").alias("population"),
    )


def polygon_attributes(properties: DataFrame, features_deg: DataFrame, mesh_year: int = 2030,
                       layers: list[str] | None = None) -> DataFrame:
    """One row per property with every polygon layer reduced (NULL where none matches).

    zoning: lowest feature id wins an overlap; flood: deepest class and the
    count of containing polygons; landslide: special warning beats warning;
    admin: smallest code; population mesh: smallest mesh code of the year.
    """
    wanted = features_deg.filter((F.col("layer") != "pop_mesh") | (F.col("year") == mesh_year))
    reduced = _reduce_layers(layer_matches(properties, wanted, layers), mesh_year)
    out = properties.select("property_id").join(reduced, "property_id", "left")
    return out.withColumn("n_flood_polygons", F.coalesce("n_flood_polygons", F.lit(0)).cast("bigint"))


def landprice_sites(land_prices: DataFrame) -> DataFrame:
    """Each (landprice_id, source) site at its latest year with a price."""
    priced = land_prices.filter(F.col("price_per_sqm").isNotNull())
    return (
        priced.groupBy("landprice_id", "source")
        .agg(F.max(F.struct("year", "price_per_sqm", "lat", "lng")).alias("_l"))
        .select("landprice_id", "source", "_l.year", "_l.price_per_sqm", "_l.lat", "_l.lng")
    )


def landprice_nearest_sites(properties: DataFrame, land_prices: DataFrame,
                            radius_m: float = LANDPRICE_RADIUS_M, k: int = LANDPRICE_MAX_SITES) -> DataFrame:
    """Up to k nearest priced sites within radius_m per property, exact distance."""
    sites = landprice_sites(land_prices)
    ranked = spatial.nearest_k_within(
        property_points(properties), sites, radius_m, k, "property_id",
        ("landprice_id", "source", "year", "price_per_sqm"), ("landprice_id", "source"))
    return ranked.select("property_id", "site_rank", "landprice_id", "source", "year",
                         "price_per_sqm", "distance_m")


def enrich_landprice(properties: DataFrame, nearest_sites: DataFrame) -> DataFrame:
    """Inverse-distance estimate from the nearest sites and the assessment ratio."""
    w = F.lit(1.0) / F.greatest(F.col("distance_m"), F.lit(1.0))
    est = (
        nearest_sites.groupBy("property_id").agg(
            F.count(F.lit(1)).cast("int").alias("n_sites"),
            (F.sum(w * F.col("price_per_sqm")) / F.sum(w)).alias("landprice_estimate"))
    )
    area = F.coalesce(F.col("land_area"), F.col("floor_area"))
    divisor = F.col("landprice_estimate") * area
    return (
        properties.select("property_id", "assessment_price", "land_area", "floor_area")
        .join(est, "property_id", "left")
        .select(
            "property_id",
            F.coalesce("n_sites", F.lit(0)).cast("int").alias("n_sites"),
            "landprice_estimate",
            F.when(F.col("assessment_price").isNotNull() & divisor.isNotNull() & (divisor != 0),
                   F.col("assessment_price").cast("double") / divisor).alias("landprice_ratio"),
            F.when(F.col("n_sites").isNull(), F.lit(NO_LANDPRICE_REASON)).alias("landprice_null_reason"),
        )
    )


def enrich_nearest_station(properties: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest station (any line), haversine distance and walking minutes at 80 m/min."""
    near = spatial.nearest_site(property_points(properties), stations.select("station_id", "lat", "lng"),
                                "property_id", "station_id")
    return (
        properties.select("property_id").join(near, "property_id", "left")
        .select("property_id", "station_id", F.col("distance_m").alias("station_distance_m"),
                F.ceil(F.col("distance_m") / WALK_M_PER_MIN).cast("int").alias("station_walk_minutes"))
    )


def admin_representative_points(features_deg: DataFrame) -> DataFrame:
    admin = features_deg.filter(F.col("layer") == "admin").select("admin_code", "geometry")
    return spatial.representative_points(admin, "admin_code")


def property_geo_enriched(properties: DataFrame, features_deg: DataFrame, area_cells: DataFrame, land_prices: DataFrame,
                          stations: DataFrame, mesh_year: int = 2030) -> DataFrame:
    """One row per property with every layer, the land-price estimate and mask points."""
    polys = polygon_attributes(properties, area_cells, mesh_year)
    station = enrich_nearest_station(properties, stations)
    price = enrich_landprice(properties, landprice_nearest_sites(properties, land_prices))
    reps = admin_representative_points(features_deg)
    cell = geo.point_cell("lat", "lng", MASK_CELL_RES)
    c_lat, c_lng = geo.cell_center(cell)
    base = properties.select("property_id", c_lat.alias("analyst_mask_lat"), c_lng.alias("analyst_mask_lng"))
    out = (
        base.join(polys, "property_id", "left")
        .join(station, "property_id", "left")
        .join(price, "property_id", "left")
        .join(broadcast_if_small(reps), "admin_code", "left")
    )
    return out.select(
        "property_id", "admin_code", "zoning_name", "flood_depth_class", "landslide_hazard_grade",
        "station_id", "station_distance_m", "station_walk_minutes",
        "landprice_estimate", "landprice_ratio", "landprice_null_reason", "population",
        "analyst_mask_lat", "analyst_mask_lng",
        F.col("rep_lat").alias("viewer_mask_lat"), F.col("rep_lng").alias("viewer_mask_lng"),
    )
