"""What to offer to whom, and at what price: property proposals and appraisals from comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators import spatial

LISTED = "売出中"
# The wanted type of customers who take any.
EITHER_TYPE = "どちらでも"
# Prices are ranked within bands of this many yen first, so that a large area is ranked by many tasks.
PRICE_BAND = 1_000_000


def customer_property_matches(customers: DataFrame, properties: DataFrame, inquiries: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` dearest listed properties that each customer can afford, in their area and of their type.

    Properties the customer has asked about are left out, whatever became of the inquiry.
    Customers without a budget or an area get none.

    Pairing every customer with every property of an area would grow with the product of both.
    Instead, the properties of an area and type stand in one row from the dearest down, a budget
    marks a place in it, and each customer looks at the next ``n`` places and one more for each
    property asked about.
    """
    any_type, one_type = F.lit("any"), lambda c: F.concat(F.lit("="), c)
    offers = properties.where(F.col("status") == LISTED).select(
        "area_code", F.explode(F.array(any_type, one_type("property_type"))).alias("kind"), F.col("listing_price").alias("price"),
        "property_id", F.lit(None).cast("long").alias("customer_id"))
    takes_any = F.coalesce(F.col("wanted_type"), F.lit(EITHER_TYPE)) == EITHER_TYPE
    budgets = customers.select(
        F.col("home_area").alias("area_code"), F.when(takes_any, any_type).otherwise(one_type("wanted_type")).alias("kind"),
        F.col("budget_max").alias("price"), F.lit(None).cast("long").alias("property_id"), "customer_id")
    shelves = offers.union(budgets).dropna(subset=["area_code", "kind", "price"]).withColumn("band", F.floor(F.col("price") / PRICE_BAND))
    # A budget stands before the properties of the same price.
    dearest_first = Window.partitionBy("area_code", "kind", "band").orderBy(F.desc("price"), F.asc_nulls_first("property_id"))
    sizes = shelves.groupBy("area_code", "kind", "band").agg(F.count("property_id").alias("size"))
    dearer = Window.partitionBy("area_code", "kind").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("area_code", "kind", "band", F.coalesce(F.sum("size").over(dearer), F.lit(0)).alias("start"))
    placed = (shelves.withColumn("at", F.count("property_id").over(dearest_first.rowsBetween(Window.unboundedPreceding, 0)))
              .join(starts, ["area_code", "kind", "band"]).withColumn("place", F.col("start") + F.col("at"))
              .select("area_code", "kind", "place", "price", "property_id", "customer_id").checkpoint())

    asked = inquiries.select("customer_id", "property_id").dropna().distinct()
    n_asked = asked.groupBy("customer_id").agg(F.count("*").alias("n_asked"))
    looks = placed.where("customer_id is not null").join(n_asked, "customer_id", "left").select(
        "customer_id", "area_code", "kind", F.explode(F.sequence(F.col("place") + 1, F.col("place") + n + F.coalesce("n_asked", F.lit(0)))).alias("place"))
    found = looks.join(placed.where("property_id is not null").drop("customer_id"), ["area_code", "kind", "place"]).join(
        asked, ["customer_id", "property_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return found.withColumn("match_rank", rank).where(F.col("match_rank") <= n).select(
        "customer_id", "match_rank", "property_id", F.col("price").alias("listing_price"))


def comparable_sales_appraisal(properties: DataFrame, sales: DataFrame, as_of: str, n: int = 5, radius_m: float = 2000.0) -> DataFrame:
    """Every listed property with the mean price per square metre of its ``n`` nearest recent sales.

    ``sales`` are contract facts with the property's ``lat``, ``lng`` and ``floor_area``.  Those of the
    year before ``as_of``, of the same type and within ``radius_m`` count; of equally near ones the
    later goes first.  ``price_ratio`` above 1 means that the asking price is above the appraisal.
    """
    listed = properties.where(F.col("status") == LISTED)
    day = F.lit(as_of).cast("date")
    recent = sales.where((F.col("contract_date") < day) & (F.col("contract_date") >= F.add_months(day, -12)) & (F.col("floor_area") > 0)).select(
        "contract_id", "contract_date", F.col("property_id").alias("sold_id"), (F.col("settled_price") / F.col("floor_area")).alias("per_sqm"),
        "property_type", "lat", "lng")
    near = spatial.nearest_others_within(listed, recent, radius_m, n, "property_id", "sold_id", ("contract_id", "contract_date", "per_sqm"),
                                         (F.desc("contract_date"), F.col("contract_id")), same=("property_type",))
    means = near.groupBy("property_id").agg(
        F.count("*").cast("int").alias("n_comparables"), F.avg("per_sqm").alias("price_per_sqm"))
    appraised = F.when(F.col("floor_area") > 0, F.col("price_per_sqm") * F.col("floor_area"))
    return listed.select("property_id", "floor_area", "listing_price").join(means, "property_id", "left").withColumn("appraised_price", appraised).select(
        "property_id", F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"), "price_per_sqm", "appraised_price",
        F.when(F.col("appraised_price") != 0, F.col("listing_price") / F.col("appraised_price")).alias("price_ratio"))
