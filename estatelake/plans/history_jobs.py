"""Jobs over every delivery of a row, not only its current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import history
from estatelake.sources.sinks import persist_run_table
from estatelake.tables import load


def property_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Gapless price and status history of every property, stored as a table."""
    return persist_run_table(history.property_version_history(load(spark, root, "properties")), "property_version_history")


def funnel_stage_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly moves between funnel stages, the flows of a Sankey chart."""
    return history.funnel_stage_flows(load(spark, root, "inquiries"))
