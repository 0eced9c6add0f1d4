"""Role-based masking of personal and location data, applied at read time.

Roles: ``admin`` sees everything; ``analyst`` and ``viewer`` see redacted
names, phones and street numbers, no exact coordinates, and coarser stored
points (a hex-cell centre for analysts, the municipality's representative
point for viewers).  Any other role is treated as ``viewer``.  Masks are
column expressions chosen by a literal role, so Catalyst folds the role
test away and the masked plan never reads what it must not show.  They
shape what a query returns; they do not stop anyone who can read the
underlying files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.text import nfkc

ROLES = ("admin", "analyst", "viewer")
REDACTED = "***"


def normalise_role(role: str) -> str:
    return role if role in ROLES else "viewer"


def mask_name(name: Column, role: str) -> Column:
    return name if normalise_role(role) == "admin" else F.when(name.isNotNull(), F.lit(REDACTED))


def mask_phone(phone: Column, role: str) -> Column:
    """All digits but the last four become '*'; other characters stay (NFKC first)."""
    if normalise_role(role) == "admin":
        return phone
    return F.regexp_replace(nfkc(phone), r"[0-9](?=(?:[^0-9]*[0-9]){4})", "*")


def mask_address(address: Column, role: str) -> Column:
    """Keep the address through its first 丁目 (town block) and hide the rest."""
    if normalise_role(role) == "admin":
        return address
    n = nfkc(address)
    pos = F.instr(n, "丁目")
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(pos > 0, F.concat(F.substring(n, F.lit(1), pos + 1), F.lit(REDACTED)))
            .otherwise(F.lit(REDACTED)))


# A digit, and what may stand between two digits of one phone number.
_DIGIT, _GAP = "[0-9０-９]", "[-－ \u3000]?"
# Noncharacters that no stored text holds; they mark where a phone number begins and ends.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
PHONE_DIGITS = 10


def mask_phones_in_text(text: Column, role: str) -> Column:
    """Hide all but the last four digits of each phone number inside a free text.

    A phone number is a longest run of at least ten digits with at most one hyphen or
    space between two of them.  All other characters stay as written.
    """
    if normalise_role(role) == "admin":
        return text
    marked = F.regexp_replace(text, f"{_DIGIT}(?:{_GAP}{_DIGIT}){{{PHONE_DIGITS - 1},}}", f"{_OPEN}$0{_CLOSE}")
    hidden = F.regexp_replace(marked, f"{_DIGIT}(?=(?:{_GAP}{_DIGIT}){{4,}}{_CLOSE})", "*")
    return F.regexp_replace(hidden, f"[{_OPEN}{_CLOSE}]", "")


def mask_exact(coord: Column, role: str) -> Column:
    return coord if normalise_role(role) == "admin" else F.lit(None).cast("double")


def mask_tiered(exact: Column, analyst: Column, viewer: Column, role: str) -> Column:
    r = normalise_role(role)
    return exact if r == "admin" else analyst if r == "analyst" else viewer


def secure_customers(customers: DataFrame, role: str) -> DataFrame:
    r = normalise_role(role)
    return customers.select(
        F.lit(role).alias("role"), "customer_id",
        mask_name(F.col("name"), r).alias("name"), mask_phone(F.col("phone"), r).alias("phone"),
        "age", "gender", "life_stage", "registered_office_id")


def secure_properties(properties: DataFrame, mask_points: DataFrame, role: str) -> DataFrame:
    """Masked property rows; cell ids and distances are not part of the view at all."""
    r = normalise_role(role)
    p = properties.join(mask_points, "property_id", "left")
    return p.select(
        F.lit(role).alias("role"), "property_id",
        mask_address(F.col("address"), r).alias("address"),
        mask_exact(F.col("lat"), r).alias("lat"), mask_exact(F.col("lng"), r).alias("lng"),
        mask_tiered(F.col("lat"), F.col("analyst_mask_lat"), F.col("viewer_mask_lat"), r).alias("mask_lat"),
        mask_tiered(F.col("lng"), F.col("analyst_mask_lng"), F.col("viewer_mask_lng"), r).alias("mask_lng"),
        "property_type", "area_code", "listing_price", "status")


def secure_inquiries(inquiries: DataFrame, role: str, office_id: int) -> DataFrame:
    """Inquiries of one office with masked memos; admin sees all offices and plain memos."""
    r = normalise_role(role)
    rows = inquiries if r == "admin" else inquiries.where(F.col("office_id") == office_id)
    return rows.select(F.lit(r).alias("role"), "inquiry_id", "office_id", "customer_id", "property_id", "inquiry_date",
                       "visit_kind", "funnel_stage", mask_phones_in_text(F.col("memo"), r).alias("memo"))


def register_secure_view(df: DataFrame, name: str, role: str) -> DataFrame:
    """Expose a masked DataFrame as the temporary view ``{name}_{role}``.

    Each role has a view of its own, so that no call changes what another role reads.
    """
    name = f"{name}_{normalise_role(role)}"
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
