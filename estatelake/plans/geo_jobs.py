"""Geo jobs: reprojection, envelopes, spatial joins, per-layer enrichment, proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.operators import enrich, spatial
from estatelake.plans.lake import Lake
from estatelake.sources.sinks import persist_run_table


def geo_reproject(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of every map feature in (lng, lat) degrees."""
    return spatial.reprojected_vertices(Lake(spark, root).t.map_areas)


def geo_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box in degrees of every map feature."""
    return spatial.envelopes(Lake(spark, root).t.map_areas)


def _join(spark: SparkSession, root: str, predicate: str) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    return spatial.join_points_polygons(
        enrich.property_points(lk.properties), lk.area_cells, predicate, "property_id", keep=("layer",))


def geo_join_contains(spark: SparkSession, root: str) -> DataFrame:
    """(property, feature) pairs with the property strictly inside the feature."""
    return _join(spark, root, "contains")


def geo_join_intersects(spark: SparkSession, root: str) -> DataFrame:
    """(property, feature) pairs with the property inside or on the feature's boundary."""
    return _join(spark, root, "covers")


def enrich_zoning(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).polygon_attributes(["zoning"]).select(
        "property_id", "zoning_feature_id", "zoning_name")


def enrich_flood(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).polygon_attributes(["flood"]).select(
        "property_id", "flood_depth_class", "n_flood_polygons")


def enrich_landslide(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).polygon_attributes(["landslide"]).select(
        "property_id", "landslide_hazard_grade")


def enrich_admin(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).polygon_attributes(["admin"]).select("property_id", "admin_code")


def enrich_mesh_population(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    lk = Lake(spark, root, mesh_year=year, store_properties=True)
    return lk.polygon_attributes(["pop_mesh"]).select("property_id", "mesh_code", "population")


def enrich_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    return enrich.enrich_nearest_station(lk.properties, lk.t.stations)


def landprice_nearest_sites(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).nearest_landprice_sites


def enrich_landprice(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root, store_properties=True).landprice


def geo_representative_point(spark: SparkSession, root: str) -> DataFrame:
    return enrich.admin_representative_points(Lake(spark, root).features)


def property_geo_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Properties with every map attribute, written as a table."""
    return persist_run_table(Lake(spark, root, store_properties=True).geo_enriched, "property_geo_enriched")


def property_office_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance from each property to its handling office.

    Offices form a small master (tens of rows per brokerage); the broadcast
    is still guarded by a row count.
    """
    lk = Lake(spark, root)
    from estatelake.session import broadcast_if_small
    off = broadcast_if_small(lk.t.offices.select(
        "office_id", F.col("lat").alias("o_lat"), F.col("lng").alias("o_lng")))
    return (
        lk.properties.select("property_id", "office_id", "lat", "lng")
        .join(off, "office_id", "left")
        .select("property_id", "office_id",
                geo.haversine_m("lat", "lng", "o_lat", "o_lng").alias("distance_m"))
    )


POI_TAGS = {"n_convenience": "shop=convenience", "n_supermarket": "shop=supermarket",
            "n_school": "amenity=school"}
POI_RADIUS_M = 500.0


def osm_pois(poi_features: DataFrame) -> DataFrame:
    """OSM points, one per (osm_type, osm_id) (a feature can be listed twice)."""
    osm = poi_features.filter(F.col("source") == "osm")
    return (
        osm.groupBy("osm_type", "osm_id")
        .agg(F.min(F.struct("poi_id", "tag", "lat", "lng")).alias("_p"))
        .select("osm_type", "osm_id", "_p.poi_id", "_p.tag", "_p.lat", "_p.lng")
    )


def poi_nearby(spark: SparkSession, root: str, radius_m: float = POI_RADIUS_M) -> DataFrame:
    """Convenience stores, supermarkets and schools within radius_m of each property."""
    lk = Lake(spark, root, store_properties=True)
    pois = osm_pois(lk.t.poi_features).filter(F.col("tag").isin(list(POI_TAGS.values())))
    pairs = spatial.within_radius(enrich.property_points(lk.properties), pois, radius_m,
                                  "property_id", ("poi_id", "tag"))
    counts = pairs.groupBy("property_id").agg(
        *[F.count_if(F.col("tag") == t).alias(n) for n, t in POI_TAGS.items()])
    return lk.properties.select("property_id").join(counts, "property_id", "left").select(
        "property_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in POI_TAGS])


def poi_source_diff(spark: SparkSession, root: str, tolerance_m: float = 50.0) -> DataFrame:
    """Schools in one source (osm or ksj) with no school of the other within tolerance."""
    lk = Lake(spark, root)
    schools = lk.t.poi_features.filter(F.col("tag") == "amenity=school")
    osm = (schools.filter(F.col("source") == "osm").groupBy("osm_type", "osm_id")
           .agg(F.min(F.struct("poi_id", "name", "lat", "lng")).alias("_p"))
           .select(F.lit("osm").alias("source"), "_p.poi_id", "_p.name", "_p.lat", "_p.lng"))
    ksj = schools.filter(F.col("source") == "ksj").select("source", "poi_id", "name", "lat", "lng")

    def missing(a: DataFrame, b: DataFrame, other: str) -> DataFrame:
        near = spatial.within_radius(a.select(F.col("poi_id").alias("_a"), "lat", "lng"),
                                     b.select(F.col("poi_id").alias("_b"), "lat", "lng"),
                                     tolerance_m, "_a", ("_b",))
        return (a.join(near.select(F.col("_a").alias("poi_id")).distinct(), "poi_id", "left_anti")
                .withColumn("missing_in", F.lit(other)))

    return missing(osm, ksj, "ksj").unionByName(missing(ksj, osm, "osm")).select(
        "source", "poi_id", "name", "lat", "lng", "missing_in")


def landprice_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Land-price index per municipality and survey year (first year = 100).

    Each site (landprice_id, source) is placed in the municipality whose
    administrative area contains it (smallest code on overlaps) by the same
    cell-keyed spatial join used for properties.
    """
    from estatelake.plans.ingest_jobs import landprice_index

    lk = Lake(spark, root)
    sites = (lk.t.land_prices.groupBy("landprice_id", "source")
             .agg(F.max(F.struct("year", "lat", "lng")).alias("_l"))   # the site's latest location
             .select("landprice_id", "source", "_l.lat", "_l.lng")
             .withColumn("site_key", F.col("landprice_id") * 2 + (F.col("source") == "L02").cast("long")))
    admin = lk.area_cells.filter(F.col("layer") == "admin")
    hits = spatial.join_points_polygons(sites.select("site_key", "lat", "lng"), admin, "covers", "site_key",
                                        keep=("admin_code",))
    site_admin = (hits.groupBy("site_key").agg(F.min("admin_code").alias("admin_code"))
                  .join(sites.select("site_key", "landprice_id", "source"), "site_key")
                  .select("landprice_id", "source", "admin_code"))
    return landprice_index(lk.t.land_prices, site_admin)
