"""Shared building blocks of the named jobs: silver tables, geo layers, facts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.bands import hazard_type
from estatelake.operators import enrich, facts, marts, metric_views, silver, spatial
from estatelake.operators.metrics import MetricView, Tables
from estatelake.session import ensure_checkpoint_dir
from estatelake.sources.sinks import table_exists
from estatelake.tables import Tables as RawTables

HAZARD_LAYERS = ["flood", "landslide"]

# Enriched columns that come from one map layer, and those that need the whole enrichment.
LAYER_OF = {"zoning_name": "zoning", "flood_depth_class": "flood", "landslide_hazard_grade": "landslide",
            "admin_code": "admin", "population": "pop_mesh"}
ENRICHED_ONLY = {"station_id", "station_distance_m", "station_walk_minutes", "landprice_estimate", "landprice_ratio",
                 "landprice_null_reason", "analyst_mask_lat", "analyst_mask_lng", "viewer_mask_lat", "viewer_mask_lng"}

# Stored map layers, per application, tables folder, name and last change of the files.
_MAP_LAYERS: dict[tuple[str, ...], DataFrame] = {}


class Lake:
    """Lazily built silver and enriched DataFrames over one tables folder.

    Properties are memoised per instance, so one job that needs silver
    properties in two branches builds a single plan fragment for both.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = "2025-01-01", mesh_year: int = 2030,
                 store_properties: bool = False, silver_root: str | None = None):
        """``store_properties``: keep silver properties as stored rows (checkpoint) for
        jobs that read them in several branches (the spatial join, the facts, the
        nearest-site rounds), so de-duplication runs once per job."""
        self.store_properties = store_properties
        # a folder of stored silver tables (see silver_layer.build_silver_layer);
        # when given, silver tables are read from it and scans prune columns
        self.silver_root = silver_root
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.t = RawTables(spark, root)
        self.as_of = as_of
        self.mesh_year = mesh_year

    # silver ------------------------------------------------------------
    def stored(self, name: str) -> DataFrame | None:
        if self.silver_root is None:
            return None
        path = f"{self.silver_root.rstrip('/')}/{name}"
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    @cached_property
    def properties(self) -> DataFrame:
        stored = self.stored("properties")
        if stored is not None:
            return stored
        p = silver.silver_properties(self.t.properties)
        return p.checkpoint() if self.store_properties else p

    @cached_property
    def customers(self) -> DataFrame:
        stored = self.stored("customers")
        return stored if stored is not None else silver.silver_customers(self.t.customers)

    @cached_property
    def offices(self) -> DataFrame:
        stored = self.stored("offices")
        return stored if stored is not None else silver.silver_offices(self.t.offices)

    @cached_property
    def inquiries(self) -> DataFrame:
        stored = self.stored("inquiries")
        return stored if stored is not None else silver.silver_inquiries(self.t.inquiries)

    @cached_property
    def contracts(self) -> DataFrame:
        stored = self.stored("contracts")
        return stored if stored is not None else silver.silver_contracts(self.t.contracts)

    # geo ---------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Map features with geometry in degrees and ring edges, stored in the checkpoint folder.

        Every spatial test reads the converted vertices many times; storing
        them keeps the conversion from being re-evaluated inside each test.
        The stored layer is reused by later jobs of the same session, until
        the map files change.
        """
        return self._map_layer("features", lambda: spatial.with_edges(spatial.to_degrees(self.t.map_areas)).repartition(
            self.spark.sparkContext.defaultParallelism))

    @cached_property
    def area_cells(self) -> DataFrame:
        """The same features cut into cells, ready for joins with points."""
        return self._map_layer("cells", lambda: spatial.clipped_cells(self.features, enrich.LAYER_COLUMNS))

    def _map_layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        changed = self.t.map_areas.agg(F.max("_metadata.file_modification_time")).first()[0]
        key = (self.spark.sparkContext.applicationId, self.t.root.rstrip("/"), name, str(changed))
        if key not in _MAP_LAYERS:
            _MAP_LAYERS[key] = build().checkpoint()
        return _MAP_LAYERS[key]

    def polygon_attributes(self, layers: list[str] | None = None) -> DataFrame:
        return enrich.polygon_attributes(self.properties, self.area_cells, self.mesh_year, layers)

    @cached_property
    def hazards(self) -> DataFrame:
        """Per property: landslide grade and flood class (only the two hazard layers)."""
        stored = self.stored("property_hazards")
        if stored is not None:
            return stored
        return self.polygon_attributes(HAZARD_LAYERS).select(
            "property_id", "landslide_hazard_grade", "flood_depth_class")

    @cached_property
    def geo_enriched(self) -> DataFrame:
        return enrich.property_geo_enriched(self.properties, self.features, self.area_cells, self.t.land_prices,
                                            self.t.stations, self.mesh_year)

    @cached_property
    def nearest_landprice_sites(self) -> DataFrame:
        return enrich.landprice_nearest_sites(self.properties, self.t.land_prices)

    @cached_property
    def landprice(self) -> DataFrame:
        return enrich.enrich_landprice(self.properties, self.nearest_landprice_sites)

    # facts -------------------------------------------------------------
    def facts(self, with_hazard: bool = True, extra_contract_cols: tuple[str, ...] = (),
              extra_property_cols: tuple[str, ...] = ()) -> DataFrame:
        return facts.contract_facts(self.contracts, self.properties,
                                    self.hazards if with_hazard else None,
                                    extra_contract_cols, extra_property_cols)

    # metric views -------------------------------------------------------
    @cached_property
    def rm_segments(self) -> DataFrame:
        return marts.customer_rm_segment(self.inquiries, self.contracts, self.as_of)

    def geo_columns(self, columns: set[str]) -> DataFrame:
        """property_id and those of the enriched columns that are asked for, testing only the layers they need."""
        hazard = "hazard_type" in columns
        layers = [c for c in LAYER_OF if c in columns or hazard and LAYER_OF[c] in HAZARD_LAYERS]
        others = sorted(ENRICHED_ONLY & columns)
        stored = self.stored("property_geo_enriched")
        if stored is None:
            stored = self.geo_enriched if others else self.polygon_attributes([LAYER_OF[c] for c in layers])
        found = stored.select("property_id", *layers, *others)
        return found.withColumn("hazard_type", hazard_type("landslide_hazard_grade", "flood_depth_class")) if hazard else found

    @property
    def tables(self) -> Tables:
        """The silver, enriched and gold tables by the names that metric view texts use."""
        return {
            "sl_contracts": lambda _: self.contracts,
            "sl_properties": lambda _: metric_views.with_walk_band(self.properties),
            "sl_customers": lambda _: metric_views.with_age_band(self.customers),
            "sl_inquiries": lambda _: self.inquiries,
            "sl_offices": lambda _: self.offices,
            "sl_property_geo_enriched": self.geo_columns,
            "gd_customer_rm_segment": lambda _: self.rm_segments,
        }

    def view(self, name: str) -> MetricView:
        return metric_views.load_view(self.spark, name, self.tables, self.as_of)
