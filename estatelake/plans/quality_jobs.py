"""Data-quality jobs: rule metrics, duplicate versions, key audits, fail-fast loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.bands import PROPERTY_TYPES
from estatelake.functions.core import trim_string_columns
from estatelake.operators import quality, silver
from estatelake.sources.sinks import persist_run_table
from estatelake.tables import Tables

PRIMARY_KEYS = [
    ("offices", ["office_id"]), ("properties", ["property_id"]), ("customers", ["customer_id"]),
    ("inquiries", ["inquiry_id"]), ("contracts", ["contract_id"]),
    ("market_index", ["month", "area_code", "property_type"]), ("map_areas", ["feature_id"]),
    ("land_prices", ["landprice_id", "year", "source"]), ("stations", ["station_id"]),
    ("poi_features", ["poi_id"]), ("address_points", ["block_code"]),
]

FOREIGN_KEYS = [
    ("properties", "office_id", "offices", "office_id"),
    ("customers", "registered_office_id", "offices", "office_id"),
    ("inquiries", "office_id", "offices", "office_id"),
    ("contracts", "office_id", "offices", "office_id"),
    ("inquiries", "customer_id", "customers", "customer_id"),
    ("contracts", "customer_id", "customers", "customer_id"),
    ("inquiries", "property_id", "properties", "property_id"),
    ("contracts", "property_id", "properties", "property_id"),
    ("contracts", "inquiry_id", "inquiries", "inquiry_id"),
]

MARKET_INDEX_RULES = [
    quality.Rule("keys_not_null", "month IS NOT NULL AND area_code IS NOT NULL AND property_type IS NOT NULL"),
    quality.Rule("month_is_first_day", "day(month) = 1"),
    quality.Rule("property_type_valid", "property_type IN (" + ", ".join(f"'{t}'" for t in PROPERTY_TYPES) + ")"),
]

# Survivor order for repeated property ids: latest version first, then the
# remaining columns, matching the silver table's choice.
_PROPERTY_VERSION_ORDER = [
    "updated_at", "listing_price", "assessment_price", "office_id", "property_type", "pref_code",
    "area_code", "address", "lat", "lng", "built_year", "floor_area", "land_area", "layout",
    "walk_minutes", "energy_grade", "insulation_grade", "quake_grade",
]


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Violations per named rule over all raw property, contract and inquiry rows."""
    t = Tables(spark, root)
    parts = [
        quality.expectation_metrics(t.properties, "properties", silver.PROPERTY_RULES),
        quality.expectation_metrics(t.contracts, "contracts", silver.CONTRACT_RULES),
        quality.expectation_metrics(trim_string_columns(t.inquiries, ["funnel_stage"]), "inquiries",
                                    silver.INQUIRY_RULES),
    ]
    return reduce(DataFrame.unionByName, parts)


def detect_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw property rows whose id repeats, with the surviving version flagged."""
    raw = Tables(spark, root).properties.withColumn(
        "_row", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    d = quality.detect_duplicates(raw, ["property_id"], _PROPERTY_VERSION_ORDER, "_row")
    return d.select("property_id", "updated_at", "listing_price", "status", "n_rows", "is_survivor")


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName,
                  [quality.check_primary_key(t[name], name, keys) for name, keys in PRIMARY_KEYS])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        quality.check_foreign_key(t[c], c, cc, t[p], p, pc) for c, cc, p, pc in FOREIGN_KEYS])


def validate_market_index_or_fail(spark: SparkSession, root: str) -> DataFrame:
    """Load the market index only if every row passes; otherwise raise and write nothing."""
    mi = Tables(spark, root).market_index
    quality.expect_or_fail(mi, MARKET_INDEX_RULES, unique_key=["month", "area_code", "property_type"])
    return persist_run_table(mi, "silver_market_index")
