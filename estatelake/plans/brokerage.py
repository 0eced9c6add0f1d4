"""Silver tables, contract facts, metric-view queries and marts.

Silver tables, marts and dashboard aggregates are written below the shared work folder;
their jobs return readers over the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import facts as facts_op
from estatelake.operators import marts, metric_views, silver
from estatelake.plans.lake import Lake
from estatelake.sources.sinks import persist_run_table

AS_OF = "2025-01-01"


# ---------------------------------------------------------------- silver

def silver_properties(spark: SparkSession, root: str) -> DataFrame:
    """One current, rule-passing row per property; violations per rule are stored beside it."""
    lk = Lake(spark, root)
    persist_run_table(silver.property_rule_metrics(lk.t.properties), "silver_properties_rule_metrics")
    return persist_run_table(lk.properties, "silver_properties")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed customer master, one row per customer."""
    return persist_run_table(Lake(spark, root).customers, "silver_customers")


def silver_offices(spark: SparkSession, root: str) -> DataFrame:
    """Offices in the seven prefectures, prefecture named."""
    return persist_run_table(Lake(spark, root).offices, "silver_offices")


def silver_inquiries(spark: SparkSession, root: str) -> DataFrame:
    """Final silver inquiries: passing stage rule, first arrival per inquiry id."""
    return Lake(spark, root).inquiries


def silver_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Final silver contracts: settled <= listing, first arrival per contract id."""
    return Lake(spark, root).contracts


def join_contract_facts(spark: SparkSession, root: str) -> DataFrame:
    """Contract fact rows with property type, area and hazard class."""
    return facts_op.fact_rows(Lake(spark, root, store_properties=True).facts(with_hazard=True))


# ---------------------------------------------------------------- metric views

def kpi_office_month(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, settled total and mean discount rate by office and month."""
    return Lake(spark, root).view("metric_sales_summary").query(
        ["office_id", "contract_month"], ["n_contracts", "total_settled_price", "avg_discount_rate"],
        order_by=["office_id", "contract_month"])


def kpi_hazard_discount(spark: SparkSession, root: str) -> DataFrame:
    """Contract count and mean discount rate by hazard class, highest rate first."""
    return Lake(spark, root, store_properties=True).view("metric_sales_summary").query(
        ["hazard_type"], ["n_contracts", "avg_discount_rate"],
        order_by=[F.col("avg_discount_rate").desc_nulls_last(), F.col("hazard_type")])


def metric_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The sales view at its finest grain."""
    return Lake(spark, root, store_properties=True).view("metric_sales_summary").query(
        ["office_id", "contract_month", "property_type", "area_code", "hazard_type"],
        ["n_contracts", "total_settled_price", "avg_settled_price", "total_discount_amount",
         "avg_discount_rate", "total_commission", "avg_commission_rate"])


def metric_filtered_measure(spark: SparkSession, root: str) -> DataFrame:
    """Loan-financed contracts and their settled total beside all contracts, per month."""
    return Lake(spark, root).view("metric_sales_financing").query(
        ["contract_month"], ["n_contracts", "n_loan_contracts", "loan_settled_total"])


def metric_composed_measure(spark: SparkSession, root: str) -> DataFrame:
    """Each office's commission as a share of its settled total (a ratio of sums)."""
    return Lake(spark, root).view("metric_sales_financing").query(
        ["office_id"], ["total_commission", "total_settled_price", "commission_share"])


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    """A sample ad-hoc metric query: sales by area and hazard class for houses, 2024."""
    return Lake(spark, root, store_properties=True).view("metric_sales_summary").query(
        ["area_code", "hazard_type"], ["n_contracts", "avg_settled_price", "avg_discount_rate"],
        where="property_type = '戸建' AND contract_month >= DATE'2024-01-01'",
        order_by=["area_code", "hazard_type"])


def metric_property(spark: SparkSession, root: str) -> DataFrame:
    """Property view at its finest grain."""
    return Lake(spark, root, as_of=AS_OF, store_properties=True).view("metric_property").query(
        ["property_type", "status", "zoning_name", "walk_band", "flood_depth_class"])


def metric_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer view at its finest grain."""
    return Lake(spark, root, as_of=AS_OF).view("metric_customer").query(
        ["rm_segment", "life_stage", "age_band", "gender"])


def metric_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel view at its finest grain."""
    return Lake(spark, root).view("metric_funnel").query(
        ["office_id", "inquiry_month", "visit_kind", "property_type"])


def kpi_funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """The three conversion rates by office and inquiry month."""
    return Lake(spark, root).view("metric_funnel").query(
        ["office_id", "inquiry_month"],
        ["rate_kakyou_to_naiken", "rate_naiken_to_moushikomi", "rate_moushikomi_to_seiyaku"])


def metric_views_from_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every measure of the four business views as a grand total, from the views' texts alone."""
    texts = {name: metric_views.view_text(name) for name in metric_views.BUSINESS_VIEWS}
    return metric_views.grand_totals(spark, texts, Lake(spark, root, as_of=as_of).tables, as_of)


# ---------------------------------------------------------------- marts

def gd_office_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(marts.office_monthly_sales(Lake(spark, root).contracts), "gd_office_monthly_sales")


def gd_property_inventory(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(marts.property_inventory(Lake(spark, root).properties), "gd_property_inventory")


def gd_market_linked_margin(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    return persist_run_table(marts.market_linked_margin(lk.facts(with_hazard=False), lk.t.market_index), "gd_market_linked_margin")


def gd_property_hazard_summary(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root, as_of=AS_OF, store_properties=True)
    return persist_run_table(marts.property_hazard_summary(lk.properties, lk.hazards, lk.facts(), AS_OF), "gd_property_hazard_summary")


def gd_contract_discount_score(spark: SparkSession, root: str) -> DataFrame:
    lk = Lake(spark, root)
    return persist_run_table(marts.contract_discount_score(lk.facts(with_hazard=False, extra_contract_cols=("customer_id",))), "gd_contract_discount_score")


def gd_customer_rm_segment(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(Lake(spark, root, as_of=AS_OF).rm_segments, "gd_customer_rm_segment")


def mv_dashboard_kpi(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(marts.dashboard_kpi(Lake(spark, root).contracts), "mv_dashboard_kpi")


def mv_hazard_discount(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(marts.hazard_discount(Lake(spark, root, store_properties=True).facts()), "mv_hazard_discount")


def mv_sales_funnel(spark: SparkSession, root: str) -> DataFrame:
    return persist_run_table(marts.sales_funnel(Lake(spark, root).inquiries), "mv_sales_funnel")
