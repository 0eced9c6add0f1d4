"""Gold marts and dashboard aggregates over silver tables and contract facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.bands import hazard_type
from estatelake.functions.core import days_between, month_number, month_start, ratio

RECENT_MONTHS = 6
HIGH_VALUE_YEN = 100_000_000


def office_monthly_sales(contracts: DataFrame) -> DataFrame:
    return (
        contracts.groupBy("office_id", month_start("contract_date").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("n_contracts"),
             F.sum("settled_price").alias("total_settled_price"),
             F.sum("commission").alias("total_commission"))
    )


def property_inventory(properties: DataFrame) -> DataFrame:
    return (
        properties.groupBy("property_type", "status")
        .agg(F.count(F.lit(1)).alias("n_properties"),
             F.sum("listing_price").alias("total_listing_price"),
             F.avg("listing_price").alias("avg_listing_price"))
    )


def discount_rate(df: DataFrame | None = None):
    return ratio("discount_amount", "listing_price")


def market_linked_margin(facts: DataFrame, market_index: DataFrame) -> DataFrame:
    """Monthly discounts per (month, area, type) beside that month's market indicators.

    Facts are aggregated first, so the join sees one row per key on each
    side; the market index is deduplicated on its key for the same reason.
    """
    agg = (
        facts.groupBy(F.col("contract_month").alias("month"), "area_code", "property_type")
        .agg(F.count(F.lit(1)).alias("n_contracts"),
             F.sum("discount_amount").alias("total_discount_amount"),
             F.avg(discount_rate()).alias("avg_discount_rate"))
    )
    keys = ["month", "area_code", "property_type"]
    mi = market_index.dropDuplicates(keys)
    return agg.join(mi, keys, "left").select(
        *keys, "n_contracts", "total_discount_amount", "avg_discount_rate",
        "trade_price_index", "land_price_index", "loan_rate_fixed", "loan_rate_variable",
        "construction_cost_index")


def property_hazard_summary(properties: DataFrame, hazards: DataFrame, facts: DataFrame,
                            as_of: str = "2025-01-01") -> DataFrame:
    """Stock and contract measures per (area, hazard class), aggregated side by side.

    Properties and contracts are aggregated separately and then full-joined
    on the grain, so no property is counted once per contract.
    """
    p = (
        properties.select("property_id", "area_code", "listed_at")
        .join(hazards.select("property_id", "landslide_hazard_grade", "flood_depth_class"),
              "property_id", "left")
        .withColumn("hazard_type", hazard_type("landslide_hazard_grade", "flood_depth_class"))
        .groupBy("area_code", "hazard_type")
        .agg(F.count(F.lit(1)).alias("n_properties"),
             F.avg(days_between(as_of, "listed_at")).alias("avg_days_on_market"))
    )
    c = (
        facts.groupBy("area_code", "hazard_type")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.avg(discount_rate()).alias("avg_discount_rate"))
    )
    c = c.withColumnRenamed("area_code", "_a").withColumnRenamed("hazard_type", "_h")
    j = p.join(c, p["area_code"].eqNullSafe(c["_a"]) & (p["hazard_type"] == c["_h"]), "full")
    return j.select(
        F.coalesce("area_code", "_a").alias("area_code"), F.coalesce("hazard_type", "_h").alias("hazard_type"),
        F.coalesce("n_properties", F.lit(0)).cast("bigint").alias("n_properties"),
        "avg_days_on_market",
        F.coalesce("n_contracts", F.lit(0)).cast("bigint").alias("n_contracts"),
        "avg_discount_rate")


def contract_discount_score(facts_with_customer: DataFrame) -> DataFrame:
    """z-score of each contract's discount rate within its (area, property type)."""
    f = facts_with_customer.withColumn("discount_rate", discount_rate())
    stats = (
        f.groupBy("area_code", "property_type")
        .agg(F.avg("discount_rate").alias("_mean"), F.stddev_samp("discount_rate").alias("_sd"),
             F.count("discount_rate").alias("_n"))
    )
    # null-safe: a NULL area or type is its own group, as in the aggregation
    s = stats.withColumnRenamed("area_code", "_a").withColumnRenamed("property_type", "_t")
    j = f.join(s, f["area_code"].eqNullSafe(s["_a"]) & f["property_type"].eqNullSafe(s["_t"]), "left")
    score = F.when(
        F.col("discount_rate").isNotNull() & (F.col("_n") >= 2) & F.col("_sd").isNotNull() & (F.col("_sd") != 0),
        (F.col("discount_rate") - F.col("_mean")) / F.col("_sd"))
    return j.select("contract_id", "office_id", "property_id", "customer_id", "area_code",
                    "property_type", "discount_rate", score.alias("discount_score"))


def customer_rm_segment(inquiries: DataFrame, contracts: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency (months since last inquiry) x monetary (lifetime settled total) segments."""
    last = inquiries.groupBy("customer_id").agg(F.max("inquiry_date").alias("last_contact_date"))
    money = contracts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.sum("settled_price").alias("total_settled_price"))
    months = (month_number(F.to_date(F.lit(as_of))) - month_number("last_contact_date")).cast("int")
    j = last.join(money, "customer_id", "left").select(
        "customer_id", "last_contact_date", months.alias("months_since_contact"),
        F.coalesce("n_contracts", F.lit(0)).cast("bigint").alias("n_contracts"),
        F.coalesce("total_settled_price", F.lit(0)).cast("bigint").alias("total_settled_price"))
    recent = F.col("months_since_contact") <= RECENT_MONTHS
    high = F.col("total_settled_price") >= HIGH_VALUE_YEN
    seg = (F.when(recent & high, "loyal").when(recent, "active").when(high, "at_risk").otherwise("dormant"))
    return j.withColumn("rm_segment", seg)


def dashboard_kpi(contracts: DataFrame) -> DataFrame:
    return (
        contracts.groupBy(month_start("contract_date").alias("month"), "office_id")
        .agg(F.count(F.lit(1)).alias("n_contracts"),
             F.sum("settled_price").alias("total_settled_price"),
             F.avg(ratio("commission", "settled_price")).alias("avg_commission_rate"))
    )


def hazard_discount(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(F.col("contract_month").alias("month"), "hazard_type", "area_code")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.avg(discount_rate()).alias("avg_discount_rate"))
    )


def sales_funnel(inquiries: DataFrame) -> DataFrame:
    """Counts per (month, office, stage) and each stage's share of the month."""
    g = (
        inquiries.groupBy(month_start("inquiry_date").alias("month"), "office_id", "funnel_stage")
        .agg(F.count(F.lit(1)).alias("n_inquiries"))
    )
    w = Window.partitionBy("month", "office_id")
    return g.withColumn("stage_share", F.col("n_inquiries") / F.sum("n_inquiries").over(w))
