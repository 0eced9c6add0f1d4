"""Jobs that support selling: proposals, appraisals, price factors and places for new offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import placement, proposals, regression
from estatelake.plans.lake import Lake


def customer_property_matches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Up to ``n`` listed properties for each customer that they have not asked about."""
    lk = Lake(spark, root)
    return proposals.customer_property_matches(lk.customers, lk.properties, lk.t.inquiries, n)


def comparable_sales_appraisal(spark: SparkSession, root: str, n: int = 5, radius_m: float = 2000.0, as_of: str = "2025-01-01") -> DataFrame:
    """Listed properties appraised by the nearest sales of the last twelve months."""
    lk = Lake(spark, root, as_of, store_properties=True)
    sales = lk.facts(with_hazard=False, extra_property_cols=("lat", "lng", "floor_area"))
    return proposals.comparable_sales_appraisal(lk.properties, sales, as_of, n, radius_m)


def office_placement_plan(spark: SparkSession, root: str, n: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """Stations where new offices would bring the most inquiries within reach."""
    lk = Lake(spark, root)
    return placement.office_placement_plan(lk.inquiries, lk.properties, lk.offices, lk.t.stations, n, radius_m)


def price_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """What hazards, zones, land price and station distance do to the settled price."""
    lk = Lake(spark, root, store_properties=True)
    places = lk.geo_columns({"hazard_type", "zoning_name", "landprice_estimate", "station_distance_m"})
    sales = lk.facts(with_hazard=False, extra_property_cols=("built_year", "floor_area"))
    return regression.price_factors(sales.join(places, "property_id"))
