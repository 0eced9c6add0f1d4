"""Named business analyses: rankings, trailing windows, comparisons and distributions.

All rankings break ties by key so results are deterministic, and top-k
reports use ``row_number`` over a window, which Spark plans with a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.bands import SPECIAL_WARNING, age_band
from estatelake.functions.core import days_between, month_number, month_start, ratio


def office_ranking(contracts: DataFrame) -> DataFrame:
    """Offices ranked by contracts within each month (1, 2, 3, ... no ties)."""
    g = contracts.groupBy(month_start("contract_date").alias("month"), "office_id").agg(
        F.count(F.lit(1)).alias("n_contracts"))
    w = Window.partitionBy("month").orderBy(F.col("n_contracts").desc(), F.col("office_id").asc_nulls_last())
    return g.withColumn("office_rank", F.row_number().over(w).cast("int"))


def office_decline(contracts: DataFrame) -> DataFrame:
    """Office months below the mean of the office's three preceding months.

    The month grid (every office with a contract x every month between the
    first and last contract month) is built from the two small distinct
    lists, so months with no contract count as zero.
    """
    monthly = contracts.groupBy("office_id", month_start("contract_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_contracts"))
    bounds = monthly.agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    offices = monthly.select("office_id").distinct()
    # one bounds row meets every office; each office then expands to its month list
    grid = offices.crossJoin(F.broadcast(bounds)).select(
        "office_id", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(monthly, ["office_id", "month"], "left").withColumn(
        "n_contracts", F.coalesce("n_contracts", F.lit(0)).cast("bigint"))
    idx = month_number("month")
    w = Window.partitionBy("office_id").orderBy(idx).rangeBetween(-3, -1)
    first_idx = bounds.select(month_number("m0").alias("_i0"))
    return (
        full.withColumn("_idx", idx)
        .withColumn("trailing_avg", F.avg("n_contracts").over(w))
        .withColumn("_n_prev", F.count(F.lit(1)).over(w))
        .crossJoin(F.broadcast(first_idx))
        .filter((F.col("_idx") - F.col("_i0") >= 3) & (F.col("n_contracts") < F.col("trailing_avg")))
        .select("office_id", "month", "n_contracts", "trailing_avg")
    )


def stale_listings(properties: DataFrame, as_of: str, min_days: int = 180) -> DataFrame:
    listed = properties.filter(F.col("status") == "売出中").select(
        "property_id", "property_type", "office_id", days_between(as_of, "listed_at").alias("days_on_market"))
    # per-type means by a partially aggregated groupBy (a type holds a large
    # share of all rows, so a window over it would put them in one task)
    means = listed.groupBy("property_type").agg(F.avg("days_on_market").alias("type_avg_days"))
    return (
        listed.join(means, listed["property_type"].eqNullSafe(means["property_type"]), "inner")
        .drop(means["property_type"])
        .filter((F.col("days_on_market") >= min_days) & (F.col("days_on_market") > F.col("type_avg_days")))
        .select("property_id", "property_type", "office_id",
                F.col("days_on_market").cast("int"), "type_avg_days")
    )


def top_types_by_segment(facts_with_customer: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    f = facts_with_customer.join(
        customers.select("customer_id", "age", "life_stage"), "customer_id", "inner")
    g = f.groupBy(age_band("age").alias("age_band"), "life_stage", "property_type").agg(
        F.count(F.lit(1)).alias("n_contracts"))
    w = Window.partitionBy("age_band", "life_stage").orderBy(F.col("n_contracts").desc(), F.col("property_type").asc_nulls_last())
    return (g.withColumn("type_rank", F.row_number().over(w).cast("int")).filter(F.col("type_rank") <= n)
            .select("age_band", "life_stage", "type_rank", "property_type", "n_contracts"))


def _rate():
    return ratio("discount_amount", "listing_price")


def flood_discount_comparison(facts: DataFrame, min_class: int = 3) -> DataFrame:
    flooded = F.coalesce(F.col("flood_depth_class") >= min_class, F.lit(False))
    return facts.agg(
        F.count_if(flooded).alias("n_flooded"),
        F.avg(F.when(flooded, _rate())).alias("rate_flooded"),
        F.count_if(~flooded).alias("n_other"),
        F.avg(F.when(~flooded, _rate())).alias("rate_other"),
    ).select(F.lit(min_class).cast("int").alias("min_class"), "n_flooded", "rate_flooded", "n_other",
             "rate_other", (F.col("rate_flooded") - F.col("rate_other")).alias("rate_gap"))


def red_zone_top_offices(properties: DataFrame, landslide: DataFrame, as_of: str, n: int = 5) -> DataFrame:
    stock = (
        properties.filter(F.col("status").isin("売出中", "商談中"))
        .join(landslide.filter(F.col("landslide_hazard_grade") == SPECIAL_WARNING).select("property_id"),
              "property_id", "left_semi")
    )
    g = stock.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("n_properties"),
        F.avg(days_between(as_of, "listed_at")).alias("avg_days_on_market"))
    w = Window.orderBy(F.col("avg_days_on_market").desc_nulls_last(), F.col("office_id").asc_nulls_last())
    return (g.withColumn("office_rank", F.row_number().over(w).cast("int")).filter(F.col("office_rank") <= n)
            .select("office_rank", "office_id", "n_properties", "avg_days_on_market"))


def walk_price_gap(facts_with_walk: DataFrame) -> DataFrame:
    near = F.col("walk_minutes") <= 5
    far = F.coalesce(F.col("walk_minutes") > 15, F.lit(True))
    return facts_with_walk.groupBy("area_code").agg(
        F.count_if(near).alias("n_near"), F.avg(F.when(near, F.col("settled_price"))).alias("avg_price_near"),
        F.count_if(far).alias("n_far"), F.avg(F.when(far, F.col("settled_price"))).alias("avg_price_far"),
    ).withColumn("price_gap", F.col("avg_price_near") - F.col("avg_price_far"))


def landprice_divergence_top(landprice: DataFrame, properties: DataFrame, n: int = 10) -> DataFrame:
    d = landprice.filter(F.col("landprice_ratio").isNotNull()).join(
        properties.select("property_id", "assessment_price"), "property_id")
    w = Window.orderBy(F.abs(F.col("landprice_ratio") - 1).desc(), F.col("property_id"))
    return (d.withColumn("divergence_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("divergence_rank") <= n)
            .select("divergence_rank", "property_id", "landprice_ratio", "landprice_estimate", "assessment_price"))


def population_sales_correlation(mesh_features: DataFrame, mesh_of_property: DataFrame, facts: DataFrame,
                                 year: int, as_of: str) -> DataFrame:
    meshes = (
        mesh_features.filter((F.col("layer") == "pop_mesh") & (F.col("year") == year))
        .groupBy("mesh_code").agg(F.sum("population").alias("population"))
        .filter(F.col("population").isNotNull())
    )
    recent = facts.filter((F.col("contract_date") >= F.date_sub(F.to_date(F.lit(as_of)), 365))
                          & (F.col("contract_date") < F.to_date(F.lit(as_of))))
    sales = (recent.join(mesh_of_property.filter(F.col("mesh_code").isNotNull()), "property_id")
             .groupBy("mesh_code").agg(F.count(F.lit(1)).alias("n_contracts")))
    j = meshes.join(sales, "mesh_code", "left").withColumn("n_contracts", F.coalesce("n_contracts", F.lit(0)))
    x, y = F.col("population").cast("double"), F.col("n_contracts").cast("double")
    stats = j.agg(
        F.count(F.lit(1)).alias("n_meshes"), F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    ok = (F.col("n_meshes") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(F.col("n_meshes").cast("bigint"),
                        F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"))


def property_type_share(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("property_type").agg(F.count(F.lit(1)).alias("n_contracts"))
    return g.withColumn("share", F.col("n_contracts") / F.sum("n_contracts").over(Window.partitionBy()))


def age_price_by_flood(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        (F.year("contract_date") - F.col("built_year")).cast("int").alias("building_age"),
        F.col("flood_depth_class").isNotNull().alias("flooded"),
    ).agg(F.count(F.lit(1)).alias("n_contracts"), F.avg("settled_price").alias("avg_settled_price"))


def walk_price_elasticity(facts_with_walk: DataFrame) -> DataFrame:
    f = facts_with_walk.filter((F.col("walk_minutes") >= 1) & (F.col("settled_price") > 0))
    lx, ly = F.log(F.col("walk_minutes").cast("double")), F.log(F.col("settled_price").cast("double"))
    g = f.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.covar_samp(lx, ly).alias("_c"), F.var_samp(lx).alias("_v"))
    return g.select("property_type", "n_rows",
                    F.when((F.col("n_rows") >= 2) & (F.col("_v") > 0), F.col("_c") / F.col("_v")).alias("elasticity"))


def divergence_histogram(landprice: DataFrame, properties: DataFrame, cap_bin: int = 20) -> DataFrame:
    d = landprice.filter(F.col("landprice_ratio").isNotNull()).join(
        properties.select("property_id", "area_code"), "property_id")
    b = F.least(F.floor(F.col("landprice_ratio") * 10), F.lit(cap_bin)).cast("int")
    return (d.groupBy("area_code", b.alias("bin")).agg(F.count(F.lit(1)).alias("n_properties"))
            .select("area_code", "bin", (F.col("bin") / 10.0).alias("bin_low"), "n_properties"))


def dormant_customers_ltv(segments: DataFrame, n: int = 100, recent_months: int = 6) -> DataFrame:
    d = segments.filter(F.col("months_since_contact") > recent_months)
    w = Window.orderBy(F.col("total_settled_price").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    return (d.withColumn("ltv_rank", F.row_number().over(w).cast("int")).filter(F.col("ltv_rank") <= n)
            .select("ltv_rank", "customer_id", "months_since_contact", "total_settled_price", "n_contracts",
                    "rm_segment"))


def usage_top_users(events: DataFrame, n: int = 10) -> DataFrame:
    """Heaviest users of an activity log: distinct events and objects per user."""
    e = events.filter(F.col("user_id").isNotNull())
    g = e.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("n_events"), F.count_distinct("event_type").alias("n_objects"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = Window.orderBy(F.col("n_events").desc(), F.col("user_id").asc_nulls_last())
    return (g.withColumn("user_rank", F.row_number().over(w).cast("int")).filter(F.col("user_rank") <= n)
            .select("user_rank", "user_id", "n_events", "n_objects", "first_ts", "last_ts"))
