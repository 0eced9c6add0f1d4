"""Write the silver layer once: every conformed table plus per-rule violation counts.

Marts and KPI jobs can then read the stored tables (``Lake(..., silver_root=...)``),
where Parquet scans prune to the columns a job uses; the de-duplication, which
must see whole rows, runs once per load instead of once per job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import silver
from estatelake.plans.lake import Lake
from estatelake.session import fresh_dir
from estatelake.sources.sinks import write_table

SILVER_TABLES = ("offices", "properties", "customers", "inquiries", "contracts")


def build_silver_layer(spark: SparkSession, root: str, silver_root: str) -> DataFrame:
    """Write silver tables and rule metrics below ``silver_root``; one row per table written."""
    lk = Lake(spark, root)
    out = []
    for name in SILVER_TABLES:
        t = write_table(getattr(lk, name), f"{silver_root}/{name}")
        out.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    metrics = reduce(DataFrame.unionByName, [
        silver.property_rule_metrics(lk.t.properties),
        silver.contract_rule_metrics(lk.t.contracts),
        silver.inquiry_rule_metrics(lk.t.inquiries),
    ])
    write_table(metrics, f"{silver_root}/_rule_metrics")
    return reduce(DataFrame.unionByName, out)


def build_enriched_layer(spark: SparkSession, root: str, silver_root: str) -> DataFrame:
    """Store the geo-enriched properties beside the silver tables, for views and marts to read."""
    lake = Lake(spark, root, silver_root=silver_root, store_properties=True)
    return write_table(lake.geo_enriched, f"{silver_root}/property_geo_enriched")


def silver_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver layer in a fresh folder below the shared work root."""
    return build_silver_layer(spark, root, fresh_dir(spark, "silver"))
