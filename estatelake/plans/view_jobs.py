"""Role-masked views and geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import geo
from estatelake.operators import enrich, geocode, masking
from estatelake.plans.lake import Lake
from estatelake.session import broadcast_if_small

DEFAULT_ROLE = "viewer"


def secure_customer_view(spark: SparkSession, root: str, role: str = DEFAULT_ROLE) -> DataFrame:
    lk = Lake(spark, root)
    return masking.register_secure_view(masking.secure_customers(lk.customers, role), "secure_customers", role)


def mask_points(lk: Lake, role: str) -> DataFrame:
    """Stored mask coordinates, computing only what the role will see."""
    r = masking.normalise_role(role)
    props = lk.properties
    if lk.stored("property_geo_enriched") is not None:
        return lk.geo_columns({"analyst_mask_lat", "analyst_mask_lng", "viewer_mask_lat", "viewer_mask_lng"})
    if r == "admin":
        return props.select("property_id", *[F.lit(None).cast("double").alias(c) for c in (
            "analyst_mask_lat", "analyst_mask_lng", "viewer_mask_lat", "viewer_mask_lng")])
    if r == "analyst":
        c_lat, c_lng = geo.cell_center(geo.point_cell("lat", "lng", enrich.MASK_CELL_RES))
        return props.select("property_id", c_lat.alias("analyst_mask_lat"), c_lng.alias("analyst_mask_lng"),
                            F.lit(None).cast("double").alias("viewer_mask_lat"),
                            F.lit(None).cast("double").alias("viewer_mask_lng"))
    admin = lk.polygon_attributes(["admin"]).select("property_id", "admin_code")
    reps = enrich.admin_representative_points(lk.features)
    return admin.join(broadcast_if_small(reps), "admin_code", "left").select(
        "property_id", F.lit(None).cast("double").alias("analyst_mask_lat"),
        F.lit(None).cast("double").alias("analyst_mask_lng"),
        F.col("rep_lat").alias("viewer_mask_lat"), F.col("rep_lng").alias("viewer_mask_lng"))


def secure_property_view(spark: SparkSession, root: str, role: str = DEFAULT_ROLE, silver_root: str | None = None) -> DataFrame:
    """Masked properties; with ``silver_root`` they and their mask points are read from its stored tables."""
    lk = Lake(spark, root, store_properties=True, silver_root=silver_root)
    df = masking.secure_properties(lk.properties, mask_points(lk, role), role)
    return masking.register_secure_view(df, "secure_properties", role)


def secure_inquiry_view(spark: SparkSession, root: str, role: str = DEFAULT_ROLE, office_id: int = 1013) -> DataFrame:
    """Inquiries as one office may see them; each office and role reads a view of its own."""
    df = masking.secure_inquiries(Lake(spark, root).inquiries, role, office_id)
    return masking.register_secure_view(df, f"secure_inquiries_{office_id}", role)


def geocode_addresses(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    return geocode.geocode(lk.properties, lk.t.address_points)
