"""Contract facts: silver contracts with their property's type, area and hazard class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.bands import hazard_type
from estatelake.functions.core import month_start

FACT_COLUMNS = [
    "contract_id", "office_id", "property_id", "contract_date", "contract_month",
    "settled_price", "listing_price", "discount_amount", "commission",
    "property_type", "area_code", "hazard_type",
]


def contract_facts(contracts: DataFrame, properties: DataFrame,
                   property_hazards: DataFrame | None = None,
                   extra_contract_cols: tuple[str, ...] = (),
                   extra_property_cols: tuple[str, ...] = ()) -> DataFrame:
    """Inner join contracts to properties, left join the per-property hazard row.

    ``property_hazards`` holds one row per property_id with
    ``landslide_hazard_grade`` and ``flood_depth_class``; a contract whose
    property has no such row is classed as having no hazard.  When it is
    omitted the hazard join is skipped entirely and hazard_type is left out,
    which callers use when no measure or dimension needs it (the left join to
    a one-row-per-key table cannot change the row count).
    """
    c = contracts.select(
        "contract_id", "office_id", "property_id", "contract_date",
        month_start("contract_date").alias("contract_month"),
        "settled_price", "listing_price", "discount_amount", "commission",
        *extra_contract_cols,
    )
    p = properties.select("property_id", "property_type", "area_code", *extra_property_cols)
    facts = c.join(p, "property_id", "inner")
    if property_hazards is None:
        return facts
    h = property_hazards.select("property_id", "landslide_hazard_grade", "flood_depth_class")
    return (
        facts.join(h, "property_id", "left")
        .withColumn("hazard_type", hazard_type("landslide_hazard_grade", "flood_depth_class"))
    )


def fact_rows(facts: DataFrame) -> DataFrame:
    """The published fact columns in their declared order."""
    return facts.select(*FACT_COLUMNS)
