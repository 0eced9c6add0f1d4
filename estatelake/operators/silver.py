"""Bronze -> silver conformance of the brokerage masters and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.bands import FUNNEL_STAGES, PREFECTURES, prefecture_name
from estatelake.functions.core import trim_blanks, trim_string_columns
from estatelake.operators.quality import Rule, expect_or_drop, expectation_metrics, one_per_key

PROPERTY_RULES = [
    Rule("built_year_min", "built_year >= 1950"),
    Rule("lat_range", "lat BETWEEN 20 AND 46"),
    Rule("lng_range", "lng BETWEEN 122 AND 154"),
    Rule("listing_price_positive", "listing_price > 0"),
]

CONTRACT_RULES = [
    Rule("settled_le_listing", "settled_price <= listing_price"),
]

_STAGE_LIST = ", ".join(f"'{s}'" for s in FUNNEL_STAGES)
INQUIRY_RULES = [
    Rule("funnel_stage_valid", f"funnel_stage IN ({_STAGE_LIST})"),
]


def latest_properties(raw: DataFrame) -> DataFrame:
    """Trim strings and keep each property's latest version.

    Latest means the newest ``updated_at``; ties go to the larger listing
    price, then the larger assessment price.
    """
    return one_per_key(
        trim_string_columns(raw), ["property_id"],
        ["updated_at", "listing_price", "assessment_price"], largest=True,
    )


def silver_properties(raw: DataFrame) -> DataFrame:
    """One current, rule-passing row per property.

    Rules apply to the latest version only, so a property whose latest row
    is bad is dropped rather than falling back to an older version.
    """
    return expect_or_drop(latest_properties(raw), PROPERTY_RULES)


def property_rule_metrics(raw: DataFrame) -> DataFrame:
    """Violation counts of the property drop rules on the latest versions."""
    return expectation_metrics(latest_properties(raw), "properties", PROPERTY_RULES)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Trimmed customer master, one row per customer_id, nothing dropped.

    A repeated id keeps the row with the latest first-contact date, then
    the smallest name.  The master's ids are meant to be unique, so the
    window partitions hold one row each in practice.
    """
    t = trim_string_columns(raw)
    w = Window.partitionBy("customer_id").orderBy(
        F.col("first_contact_date").desc_nulls_last(), F.col("name").asc_nulls_last())
    return t.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def silver_offices(raw: DataFrame) -> DataFrame:
    """Offices in the seven prefectures, with the prefecture named."""
    kept = raw.filter(F.col("pref_code").isin(list(PREFECTURES)))
    return kept.select(
        "office_id", trim_blanks("office_name").alias("office_name"), "office_kind",
        "pref_code", prefecture_name("pref_code").alias("pref_name"),
        trim_blanks("city").alias("city"), "lat", "lng", "opened_on",
    )


def conform_inquiries(raw: DataFrame) -> DataFrame:
    """Trim every string column of raw inquiry rows (no row is dropped here)."""
    return trim_string_columns(raw)


def passing_inquiries(conformed: DataFrame) -> DataFrame:
    """Rows whose trimmed funnel stage is one of the five stages."""
    return expect_or_drop(conformed, INQUIRY_RULES)


def first_arrival(df: DataFrame, key: str, tie_breaks: list[str]) -> DataFrame:
    """Per key, the row that arrived first (received_at, then the tie breaks)."""
    return one_per_key(df, [key], ["received_at", *tie_breaks], largest=False)


def silver_inquiries(raw: DataFrame) -> DataFrame:
    """Batch equivalent of the inquiry stream: passing rows, first arrival per id."""
    return first_arrival(passing_inquiries(conform_inquiries(raw)), "inquiry_id",
                         ["source_file", "funnel_stage"])


def inquiry_rule_metrics(raw: DataFrame) -> DataFrame:
    return expectation_metrics(conform_inquiries(raw), "inquiries", INQUIRY_RULES)


def passing_contracts(conformed: DataFrame) -> DataFrame:
    return expect_or_drop(conformed, CONTRACT_RULES)


def silver_contracts(raw: DataFrame) -> DataFrame:
    """Batch equivalent of the contract stream: rule-passing, first arrival per id."""
    return first_arrival(passing_contracts(trim_string_columns(raw)), "contract_id",
                         ["source_file", "settled_price"])


def contract_rule_metrics(raw: DataFrame) -> DataFrame:
    return expectation_metrics(trim_string_columns(raw), "contracts", CONTRACT_RULES)
