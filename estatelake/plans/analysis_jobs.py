"""Named analyses over the silver, fact and enrichment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import analyses
from estatelake.plans.lake import Lake

AS_OF = "2025-01-01"


def office_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analyses.office_ranking(Lake(spark, root).contracts)


def office_decline(spark: SparkSession, root: str) -> DataFrame:
    return analyses.office_decline(Lake(spark, root).contracts)


def stale_listings(spark: SparkSession, root: str, as_of: str = AS_OF, min_days: int = 180) -> DataFrame:
    return analyses.stale_listings(Lake(spark, root).properties, as_of, min_days)


def top_types_by_segment(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    lk = Lake(spark, root)
    return analyses.top_types_by_segment(
        lk.facts(with_hazard=False, extra_contract_cols=("customer_id",)), lk.customers, n)


def flood_discount_comparison(spark: SparkSession, root: str, min_class: int = 3) -> DataFrame:
    return analyses.flood_discount_comparison(Lake(spark, root, store_properties=True).facts(), min_class)


def red_zone_top_offices(spark: SparkSession, root: str, n: int = 5, as_of: str = AS_OF) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    return analyses.red_zone_top_offices(lk.properties, lk.polygon_attributes(["landslide"]), as_of, n)


def walk_price_gap(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    return analyses.walk_price_gap(lk.facts(with_hazard=False, extra_property_cols=("walk_minutes",)))


def landprice_divergence_top(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    return analyses.landprice_divergence_top(lk.landprice, lk.properties, n)


def population_sales_correlation(spark: SparkSession, root: str, year: int = 2030,
                                 as_of: str = AS_OF) -> DataFrame:
    lk = Lake(spark, root, mesh_year=year, store_properties=True)
    mesh = lk.polygon_attributes(["pop_mesh"]).select("property_id", "mesh_code")
    return analyses.population_sales_correlation(lk.t.map_areas, mesh, lk.facts(with_hazard=False),
                                                 year, as_of)


def property_type_share(spark: SparkSession, root: str) -> DataFrame:
    return analyses.property_type_share(Lake(spark, root).facts(with_hazard=False))


def age_price_by_flood(spark: SparkSession, root: str) -> DataFrame:
    return analyses.age_price_by_flood(Lake(spark, root, store_properties=True).facts(extra_property_cols=("built_year",)))


def walk_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    return analyses.walk_price_elasticity(lk.facts(with_hazard=False, extra_property_cols=("walk_minutes",)))


def divergence_histogram(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root, store_properties=True)
    return analyses.divergence_histogram(lk.landprice, lk.properties)


def dormant_customers_ltv(spark: SparkSession, root: str, n: int = 100, as_of: str = AS_OF) -> DataFrame:
    return analyses.dormant_customers_ltv(Lake(spark, root, as_of=as_of).rm_segments, n)


def usage_top_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analyses.usage_top_users(Lake(spark, root).t.events, n)
