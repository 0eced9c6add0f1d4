"""Declared schemas of the brokerage and map tables, and a reader for them.

Every read states its schema so no job depends on inference, and a missing
or retyped column fails at the scan rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"

SCHEMAS: dict[str, str] = {
    "offices": (
        "office_id bigint, office_name string, office_kind string, pref_code string, "
        "city string, lat double, lng double, opened_on date"
    ),
    "properties": (
        "property_id bigint, office_id bigint, property_type string, pref_code string, "
        "area_code string, address string, lat double, lng double, built_year int, "
        "floor_area double, land_area double, layout string, walk_minutes int, "
        "energy_grade int, insulation_grade int, quake_grade int, listing_price bigint, "
        "assessment_price bigint, listed_at date, status string, updated_at timestamp"
    ),
    "customers": (
        "customer_id bigint, name string, age int, gender string, phone string, "
        "home_area string, registered_office_id bigint, first_contact_date date, "
        "income_range string, family string, life_stage string, wanted_type string, "
        "budget_max bigint"
    ),
    "inquiries": (
        "inquiry_id string, customer_id bigint, office_id bigint, property_id bigint, "
        "inquiry_date date, visit_kind string, funnel_stage string, status string, "
        "memo string, received_at timestamp, source_file string"
    ),
    "contracts": (
        "contract_id bigint, inquiry_id string, customer_id bigint, office_id bigint, "
        "property_id bigint, contract_date date, settled_price bigint, listing_price bigint, "
        "discount_amount bigint, commission bigint, payment_method string, "
        "received_at timestamp, source_file string"
    ),
    "market_index": (
        "month date, area_code string, property_type string, trade_price_index double, "
        "land_price_index double, loan_rate_fixed double, loan_rate_variable double, "
        "construction_cost_index double"
    ),
    "trade_records": (
        "file_name string, trade_type string, period string, trade_price string, "
        "prefecture string, municipality string, municipality_code string, "
        "district_name string, area string, building_year string, floor_plan string"
    ),
    "map_areas": (
        "feature_id bigint, layer string, source_file string, name string, "
        "zoning_name string, depth_class int, hazard_grade string, admin_code string, "
        "mesh_code string, year int, population bigint, crs string, "
        f"geometry {GEOMETRY}"
    ),
    "land_prices": (
        "landprice_id bigint, year int, source string, price_per_sqm bigint, "
        "land_use string, address string, lat double, lng double"
    ),
    "stations": (
        "station_id bigint, station_name string, line_name string, operator_name string, "
        "pref_code string, lat double, lng double"
    ),
    "poi_features": (
        "poi_id bigint, source string, region string, osm_type string, osm_id bigint, "
        "tag string, name string, brand string, lat double, lng double, "
        "tags map<string,string>"
    ),
    "address_points": (
        "block_code string, pref_name string, city_name string, town_name string, "
        "lat double, lng double"
    ),
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy, memoised access to the tables under one root folder.

    A job touches only the tables it names, and each is scanned through the
    same DataFrame so Spark can reuse exchanges when a table feeds two
    branches of one plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
